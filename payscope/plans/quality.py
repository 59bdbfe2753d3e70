"""Data-quality reports on the delivered tables: repeated ids, late rows,
unknown keys, suspicious amounts, label anomalies and rule counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.plans.sqltext import FACTS_BY_YEAR
from payscope.schemas import FACT_COLUMNS, SUCCESS_STATUS_ID
from payscope.sources.lookup import strip_edges
from payscope.sources.tables import distinct_clustered

SUCCESS = SUCCESS_STATUS_ID
INT32_MAX = 2147483647


def _row_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in FACT_COLUMNS])


def duplicate_transaction_ids(facts_by_year: DataFrame) -> DataFrame:
    """Transaction ids on two or more delivered rows, with row and version counts."""
    # Ids are near-unique: one shuffle on the id serves both the distinct-version
    # count and the per-id aggregate.
    rows = facts_by_year.filter(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    per = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(_row_struct()).alias("versions"),
        F.count(F.when(F.col("source_year") == 2019, 1)).alias("rows_2019"),
        F.count(F.when(F.col("source_year") == 2020, 1)).alias("rows_2020"),
        F.array_sort(F.collect_set("status_id")).alias("statuses"),
    )
    return per.filter(F.col("row_count") >= 2)


DUPLICATE_TRANSACTION_IDS_SQL = f"""
WITH r AS (SELECT * FROM {FACTS_BY_YEAR} WHERE transaction_id IS NOT NULL),
v AS (SELECT transaction_id, count(*) AS versions FROM (
        SELECT DISTINCT transaction_id, customer_id, scenario_id, status_id, charged_amount, transaction_time FROM r)
      GROUP BY transaction_id)
SELECT r.transaction_id, count(*) AS row_count, any_value(v.versions) AS versions,
       count(CASE WHEN source_year = 2019 THEN 1 END) AS rows_2019,
       count(CASE WHEN source_year = 2020 THEN 1 END) AS rows_2020,
       coalesce(list_sort(list_distinct(list(status_id) FILTER (WHERE status_id IS NOT NULL))), []) AS statuses
FROM r JOIN v ON r.transaction_id = v.transaction_id
GROUP BY r.transaction_id HAVING count(*) >= 2
"""


def latest_transaction_status(stacked: DataFrame) -> DataFrame:
    """One current row per transaction id: the latest version, NULL times losing.

    Ties on time go to the largest status, amount, customer and scenario, NULL
    lowest; a struct maximum expresses that order and aggregates map-side.
    """
    # De-duplicate clustered by id, so the per-id aggregation needs no second shuffle.
    rows = distinct_clustered(stacked.filter(F.col("transaction_id").isNotNull()), ("transaction_id",))
    order = F.struct(
        "transaction_time", "status_id", "charged_amount", "customer_id", "scenario_id"
    )
    per = rows.groupBy("transaction_id").agg(
        F.max(order).alias("_latest"), F.count(F.lit(1)).alias("versions")
    )
    return per.select(
        "transaction_id",
        F.col("_latest.customer_id").alias("customer_id"),
        F.col("_latest.scenario_id").alias("scenario_id"),
        F.col("_latest.status_id").alias("status_id"),
        F.col("_latest.charged_amount").alias("charged_amount"),
        F.col("_latest.transaction_time").alias("transaction_time"),
        "versions",
    )


LATEST_TRANSACTION_STATUS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
  WHERE transaction_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_time DESC NULLS LAST,
            status_id DESC NULLS LAST, charged_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
            scenario_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS versions
  FROM d
)
SELECT transaction_id, customer_id, scenario_id, status_id, charged_amount, transaction_time, versions
FROM r WHERE rn = 1
"""


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a table clustered by ``key``: hash-partitioned and sorted within files."""
    df.repartition(buckets, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def late_arriving_rows(facts_by_year: DataFrame) -> DataFrame:
    """Rows stamped outside their delivery year, with calendar days outside it."""
    rows = facts_by_year.filter(
        F.col("transaction_time").isNotNull()
        & (F.year("transaction_time") != F.col("source_year"))
    )
    day = F.to_date("transaction_time")
    first = F.make_date(F.col("source_year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("source_year"), F.lit(12), F.lit(31))
    outside = F.when(day < first, F.datediff(first, day)).otherwise(F.datediff(day, last))
    return rows.withColumn("days_outside", outside.cast("int"))


LATE_ARRIVING_ROWS_SQL = f"""
SELECT *, CAST(CASE WHEN CAST(transaction_time AS DATE) < make_date(source_year, 1, 1)
                THEN make_date(source_year, 1, 1) - CAST(transaction_time AS DATE)
                ELSE CAST(transaction_time AS DATE) - make_date(source_year, 12, 31) END AS INTEGER) AS days_outside
FROM {FACTS_BY_YEAR} f
WHERE transaction_time IS NOT NULL AND year(transaction_time) <> source_year
"""


def unknown_dimension_keys(facts_by_year: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Scenario and status ids used by facts but absent from their dimensions.

    One pass over the facts: both dimensions' keys are looked up (broadcast),
    each row yields zero, one or two unknown-key entries, and those aggregate.
    """
    known_s = scenario.select("scenario_id", F.lit(True).alias("_known_s"))
    known_t = status.select("status_id", F.lit(True).alias("_known_t"))
    rows = facts_by_year.join(known_s, "scenario_id", "left").join(known_t, "status_id", "left")
    unknown = F.array_compact(
        F.array(
            F.when(
                F.col("scenario_id").isNotNull() & F.col("_known_s").isNull(),
                F.struct(F.lit("scenario").alias("dimension"), F.col("scenario_id").alias("id")),
            ),
            F.when(
                F.col("status_id").isNotNull() & F.col("_known_t").isNull(),
                F.struct(F.lit("status").alias("dimension"), F.col("status_id").alias("id")),
            ),
        )
    )
    entries = rows.select("source_year", "transaction_time", F.explode(unknown).alias("_u"))
    return entries.groupBy(
        "source_year", F.col("_u.dimension").alias("dimension"), F.col("_u.id").alias("id")
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


UNKNOWN_DIMENSION_KEYS_SQL = f"""
SELECT source_year, 'scenario' AS dimension, scenario_id AS id, count(*) AS row_count,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM {FACTS_BY_YEAR} f
WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM dim_scenario)
GROUP BY 1, 3
UNION ALL
SELECT source_year, 'status', status_id, count(*), min(transaction_time), max(transaction_time)
FROM {FACTS_BY_YEAR} f
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM dim_status)
GROUP BY 1, 3
"""


def dimension_label_anomalies(scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Labels that are NULL, padded with white space, or case variants of another label."""
    labels = scenario.select(
        F.lit("dim_scenario").alias("table_name"),
        F.col("scenario_id").alias("id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in ("transaction_type", "category", "sub_category")
                ]
            )
        ).alias("l"),
    ).unionByName(
        status.select(
            F.lit("dim_status").alias("table_name"),
            F.col("status_id").alias("id"),
            F.explode(
                F.array(
                    F.struct(
                        F.lit("status_description").alias("column_name"),
                        F.col("status_description").alias("value"),
                    )
                )
            ).alias("l"),
        )
    ).select("table_name", "id", "l.column_name", "l.value")
    trimmed = strip_edges(F.col("value"))
    labels = labels.withColumn("_trim", trimmed).withColumn("_fold", F.lower(F.upper(trimmed)))
    variants = (
        labels.filter(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "_fold")
        .agg(F.countDistinct("_trim").alias("_forms"))
        .filter(F.col("_forms") > 1)
    )
    tagged = labels.join(variants, ["table_name", "column_name", "_fold"], "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_forms").isNotNull(), F.lit("case_variant")),
            F.when(F.col("value").isNull(), F.lit("null")),
            F.when(F.col("value") != F.col("_trim"), F.lit("padded")),
        )
    )
    out = tagged.select("table_name", "id", "column_name", "value", issues.alias("issues"))
    return out.filter(F.size("issues") > 0)


def segment_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Missing, doubled ('multiple'), repeated and malformed codes in the segment lookup.

    The 125 valid codes are generated from a range of 125 numbers.
    """
    codes = lookup.sparkSession.range(125).select(
        F.concat(
            (F.floor(F.col("id") / 25) + 1).cast("string"),
            (F.floor(F.col("id") / 5) % 5 + 1).cast("string"),
            (F.col("id") % 5 + 1).cast("string"),
        ).alias("code")
    )
    per_code = lookup.groupBy("scores").agg(
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.countDistinct("segment").alias("_names"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("segment", "scores").alias("_distinct_rows"),
    )
    joined = codes.join(per_code, codes["code"] == per_code["scores"], "full")
    segments = F.coalesce(F.col("segments"), F.array().cast("array<string>"))
    found = []
    found.append(
        joined.filter(F.col("code").isNotNull() & F.col("scores").isNull()).select(
            "code", F.lit("missing").alias("issue"), segments.alias("segments")
        )
    )
    found.append(
        joined.filter(F.col("code").isNotNull() & (F.col("_names") >= 2)).select(
            "code", F.lit("multiple").alias("issue"), segments.alias("segments")
        )
    )
    found.append(
        joined.filter(F.col("code").isNotNull() & (F.col("_rows") > F.col("_distinct_rows"))).select(
            "code", F.lit("repeated").alias("issue"), segments.alias("segments")
        )
    )
    found.append(
        joined.filter(F.col("code").isNull() & F.col("scores").isNotNull()).select(
            F.col("scores").alias("code"), F.lit("malformed").alias("issue"), segments.alias("segments")
        )
    )
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


SEGMENT_LOOKUP_CONFLICTS_SQL = """
WITH codes AS (
  SELECT CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS code
  FROM range(1, 6) a(r), range(1, 6) b(f), range(1, 6) c(m)
), per AS (
  SELECT scores, list_sort(list_distinct(list(segment))) AS segments, count(DISTINCT segment) AS names,
         count(*) AS n_rows, count(DISTINCT (segment, scores)) AS distinct_rows
  FROM segment_scores GROUP BY scores
)
SELECT c.code, 'missing' AS issue, CAST([] AS VARCHAR[]) AS segments FROM codes c
  WHERE c.code NOT IN (SELECT scores FROM per)
UNION ALL SELECT p.scores, 'multiple', p.segments FROM per p WHERE p.scores IN (SELECT code FROM codes) AND p.names >= 2
UNION ALL SELECT p.scores, 'repeated', p.segments FROM per p WHERE p.scores IN (SELECT code FROM codes) AND p.n_rows > p.distinct_rows
UNION ALL SELECT p.scores, 'malformed', p.segments FROM per p WHERE p.scores NOT IN (SELECT code FROM codes)
"""


def suspect_amounts(facts_by_year: DataFrame) -> DataFrame:
    """Rows whose amount is negative, zero, or beyond a 32-bit integer."""
    amount = F.col("charged_amount")
    issue = (
        F.when(amount < 0, F.lit("negative"))
        .when(amount == 0, F.lit("zero"))
        .when(amount > INT32_MAX, F.lit("over_int32"))
    )
    return facts_by_year.withColumn("issue", issue).filter(F.col("issue").isNotNull())


SUSPECT_AMOUNTS_SQL = f"""
SELECT *, CASE WHEN charged_amount < 0 THEN 'negative' WHEN charged_amount = 0 THEN 'zero'
               ELSE 'over_int32' END AS issue
FROM {FACTS_BY_YEAR} f WHERE charged_amount < 0 OR charged_amount = 0 OR charged_amount > 2147483647
"""

VALIDATION_RULES = (
    "null_transaction_id",
    "null_customer_id",
    "null_scenario_id",
    "null_status_id",
    "null_charged_amount",
    "null_transaction_time",
    "unknown_scenario",
    "unknown_status",
    "outside_year",
    "negative_amount",
    "amount_over_int32",
    "duplicate_row",
    "repeated_id",
)


def validate_transactions(facts_by_year: DataFrame, scenario: DataFrame, status: DataFrame, years=(2019, 2020)) -> DataFrame:
    """Rule-violation counts per delivery year; every rule and year appears, zeros included.

    One scan and one shuffle: rows are clustered by (year, id), those without an
    id by all their values, so that they don't meet in one task. Each distinct
    whole row is counted with its multiplicity, per-id version counts follow on
    the same partitioning, and the per-year totals are a small final aggregate.
    """
    known_s = scenario.select("scenario_id", F.lit(True).alias("_known_s"))
    known_t = status.select("status_id", F.lit(True).alias("_known_t"))
    c = F.col
    rows = (
        facts_by_year.join(known_s, "scenario_id", "left")
        .join(known_t, "status_id", "left")
        .withColumn("_spread", F.when(c("transaction_id").isNull(), F.xxhash64(*FACT_COLUMNS)))
        .repartition("source_year", "transaction_id", "_spread")
    )
    # The flags and the spread depend only on the row's values, so they never split a whole-row group.
    whole = rows.groupBy(*FACT_COLUMNS, "source_year", "_known_s", "_known_t", "_spread").agg(
        F.count(F.lit(1)).alias("_m")
    )
    rules = {
        **{f"null_{col}": c(col).isNull() for col in FACT_COLUMNS},
        "unknown_scenario": c("scenario_id").isNotNull() & c("_known_s").isNull(),
        "unknown_status": c("status_id").isNotNull() & c("_known_t").isNull(),
        "outside_year": c("transaction_time").isNotNull() & (F.year("transaction_time") != c("source_year")),
        "negative_amount": c("charged_amount") < 0,
        "amount_over_int32": c("charged_amount") > INT32_MAX,
    }
    per_id = whole.groupBy("source_year", "transaction_id", "_spread").agg(
        *[F.sum(F.when(cond, c("_m")).otherwise(0)).alias(name) for name, cond in rules.items()],
        F.sum("_m").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
    )
    wide = per_id.groupBy("source_year").agg(
        *[F.sum(name).alias(name) for name in rules],
        (F.sum("_rows") - F.sum("_versions")).alias("duplicate_row"),
        F.count(F.when(c("transaction_id").isNotNull() & (c("_versions") >= 2), 1)).alias("repeated_id"),
    )
    spark = facts_by_year.sparkSession
    grid = spark.createDataFrame([(int(y),) for y in years], "source_year int")
    wide = grid.join(wide, "source_year", "left")
    long = wide.select(
        "source_year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.coalesce(c(r).cast("long"), F.lit(0).cast("long")).alias("violations"))
                    for r in VALIDATION_RULES
                ]
            )
        ).alias("v"),
    )
    return long.select("source_year", "v.rule", "v.violations")


VALIDATE_TRANSACTIONS_SQL = f"""
WITH f AS (SELECT * FROM {FACTS_BY_YEAR}),
base AS (
  SELECT f.source_year,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE f.scenario_id IS NULL) AS null_scenario_id,
    count(*) FILTER (WHERE f.status_id IS NULL) AS null_status_id,
    count(*) FILTER (WHERE charged_amount IS NULL) AS null_charged_amount,
    count(*) FILTER (WHERE transaction_time IS NULL) AS null_transaction_time,
    count(*) FILTER (WHERE f.scenario_id IS NOT NULL AND s.scenario_id IS NULL) AS unknown_scenario,
    count(*) FILTER (WHERE f.status_id IS NOT NULL AND t.status_id IS NULL) AS unknown_status,
    count(*) FILTER (WHERE transaction_time IS NOT NULL AND year(transaction_time) <> f.source_year) AS outside_year,
    count(*) FILTER (WHERE charged_amount < 0) AS negative_amount,
    count(*) FILTER (WHERE charged_amount > 2147483647) AS amount_over_int32,
    count(*) AS n
  FROM f LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
         LEFT JOIN dim_status t ON f.status_id = t.status_id
  GROUP BY f.source_year
), d AS (SELECT DISTINCT * FROM f),
dup AS (SELECT source_year, count(*) AS nd FROM d GROUP BY source_year),
rep AS (SELECT source_year, count(*) AS repeated_id FROM (
          SELECT source_year, transaction_id FROM d WHERE transaction_id IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY source_year),
wide AS (
  SELECT b.*, b.n - dup.nd AS duplicate_row, coalesce(rep.repeated_id, 0) AS repeated_id
  FROM base b JOIN dup ON b.source_year = dup.source_year LEFT JOIN rep ON b.source_year = rep.source_year
)
SELECT CAST(source_year AS INTEGER) AS source_year, rule, CAST(violations AS BIGINT) AS violations FROM wide
UNPIVOT (violations FOR rule IN ({", ".join(VALIDATION_RULES)}))
"""


def scenario_coverage(stacked: DataFrame, scenario: DataFrame) -> DataFrame:
    """Usage of every scenario: dimension rows, ids only in facts, and NULL ids."""
    used = stacked.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("status_id") == SUCCESS, 1)).alias("successful"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    dim = scenario.withColumn("_in_dim", F.lit(True))
    joined = used.join(dim, used["scenario_id"] == dim["scenario_id"], "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.coalesce(dim["scenario_id"], used["scenario_id"]).alias("scenario_id"),
        F.coalesce(F.col("_in_dim"), F.lit(False)).alias("in_dimension"),
        "transaction_type",
        "category",
        "sub_category",
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("successful", zero).alias("successful"),
        "first_time",
        "last_time",
    )


SCENARIO_COVERAGE_SQL = """
WITH u AS (
  SELECT scenario_id, count(*) AS transactions, count(CASE WHEN status_id = 1 THEN 1 END) AS successful,
         min(transaction_time) AS first_time, max(transaction_time) AS last_time
  FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) GROUP BY scenario_id
)
SELECT coalesce(d.scenario_id, u.scenario_id) AS scenario_id, d.scenario_id IS NOT NULL AS in_dimension,
       d.transaction_type, d.category, d.sub_category, coalesce(u.transactions, 0) AS transactions,
       coalesce(u.successful, 0) AS successful, u.first_time, u.last_time
FROM u FULL OUTER JOIN dim_scenario d ON u.scenario_id = d.scenario_id
"""


DIMENSION_LABEL_ANOMALIES_SQL = r"""
WITH l AS (
  SELECT 'dim_scenario' AS table_name, scenario_id AS id, 'transaction_type' AS column_name, transaction_type AS value FROM dim_scenario
  UNION ALL SELECT 'dim_scenario', scenario_id, 'category', category FROM dim_scenario
  UNION ALL SELECT 'dim_scenario', scenario_id, 'sub_category', sub_category FROM dim_scenario
  UNION ALL SELECT 'dim_status', status_id, 'status_description', status_description FROM dim_status
), t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tr FROM l),
v AS (SELECT table_name, column_name, lower(upper(tr)) AS fold FROM t WHERE value IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(DISTINCT tr) > 1),
x AS (
  SELECT t.table_name, t.id, t.column_name, t.value,
         list_filter([CASE WHEN v.fold IS NOT NULL THEN 'case_variant' END,
                      CASE WHEN t.value IS NULL THEN 'null' END,
                      CASE WHEN regexp_matches(t.value, '^\s|\s$') THEN 'padded' END], lambda x: x IS NOT NULL) AS issues
  FROM t LEFT JOIN v ON t.table_name = v.table_name AND t.column_name = v.column_name AND lower(upper(t.tr)) = v.fold
)
SELECT table_name, CAST(id AS INTEGER) AS id, column_name, value, issues FROM x WHERE len(issues) > 0
"""
