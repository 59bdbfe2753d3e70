"""RFM segmentation: recency, frequency and monetary metrics, quintile scores,
segment lookup, and summaries built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.calendar import days_until
from payscope.operators.ranking import asc, desc, with_tiles
from payscope.plans.sqltext import DISTINCT_FACTS
from payscope.schemas import SUCCESS_STATUS_ID
from payscope.session import written
from payscope.sources.tables import distinct_clustered

# De-duplicate on this clustering so the distinct-id count reuses its shuffle.
METRICS_CLUSTERING = ("customer_id", "transaction_id")

SUCCESS = SUCCESS_STATUS_ID
AS_OF = "2020-12-31"

# Orderings from worst to best, so tile 5 is always best. Ties break on customer_id.
RECENCY_ORDER = [desc("recency", nulls_first=False), asc("customer_id", nulls_first=True)]
FREQUENCY_ORDER = [asc("frequency", nulls_first=True), asc("customer_id", nulls_first=True)]
MONETARY_ORDER = [asc("monetary", nulls_first=True), asc("customer_id", nulls_first=True)]


def rfm_metrics(distinct_facts: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Recency (days to ``as_of``), frequency (distinct ids) and monetary value per customer.

    Expects whole-row de-duplicated facts; keeps successful rows only.
    """
    rows = distinct_facts.filter(F.col("status_id") == SUCCESS)
    return rows.groupBy("customer_id").agg(
        days_until(F.max("transaction_time"), as_of).alias("recency"),
        F.countDistinct("transaction_id").alias("frequency"),
        F.sum("charged_amount").alias("monetary"),
    )


RFM_METRICS_SQL = f"""
SELECT customer_id,
       CAST(DATE '2020-12-31' - CAST(max(transaction_time) AS DATE) AS INTEGER) AS recency,
       count(DISTINCT transaction_id) AS frequency,
       CAST(sum(charged_amount) AS BIGINT) AS monetary
FROM {DISTINCT_FACTS} f WHERE status_id = 1 GROUP BY customer_id
"""


SCORES = {"r_score": RECENCY_ORDER, "f_score": FREQUENCY_ORDER, "m_score": MONETARY_ORDER}


def rfm_scores(metrics: DataFrame, tiles: int = 5, snapshot: str | None = None) -> DataFrame:
    """Equal-count tiles for recency, frequency and monetary value, and their code.

    ``snapshot`` names a column by whose values customers are scored apart. The
    metrics are written to the work folder, since finding the tiles reads them
    several times.
    """
    scored = with_tiles(written(metrics, "rfm-metrics"), SCORES, tiles, group_by=snapshot)
    return scored.withColumn("rfm_overall", F.concat_ws("", *(F.col(c).cast("string") for c in SCORES)))


def _scores_sql(metrics_sql: str) -> str:
    return f"""
WITH m AS ({metrics_sql}),
s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
  FROM m
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_overall
FROM s
"""


RFM_SCORES_SQL = _scores_sql(RFM_METRICS_SQL)


def rfm_segments(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pair each scored customer with every lookup row of its exact code.

    A code listed under two segments yields two rows for that customer; a code
    with no lookup row yields a NULL segment.
    """
    joined = scores.join(lookup, scores["rfm_overall"] == lookup["scores"], "left")
    return joined.select(
        scores["customer_id"],
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_overall",
        lookup["segment"],
    )


RFM_SEGMENTS_SQL = f"""
WITH sc AS ({RFM_SCORES_SQL})
SELECT sc.*, l.segment FROM sc LEFT JOIN segment_scores l ON l.scores = sc.rfm_overall
"""


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each segment."""
    per_customer = segments.dropDuplicates(["segment", "customer_id"])
    return per_customer.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_monetary"),
    )


RFM_SEGMENT_SUMMARY_SQL = f"""
WITH sg AS ({RFM_SEGMENTS_SQL}),
d AS (SELECT DISTINCT ON (segment, customer_id) * FROM sg)
SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary, CAST(sum(monetary) AS BIGINT) AS total_monetary
FROM d GROUP BY segment
"""


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Customers and spend for each (R, F, M) score combination."""
    return scores.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary_total")
    )


RFM_SCORE_DISTRIBUTION_SQL = f"""
WITH sc AS ({RFM_SCORES_SQL})
SELECT r_score, f_score, m_score, count(*) AS customers, CAST(sum(monetary) AS BIGINT) AS monetary_total
FROM sc GROUP BY 1, 2, 3
"""


def rfm_snapshot(fact: DataFrame, as_of: str) -> DataFrame:
    """RFM codes of one yearly table alone: distinct rows, successful, known customers."""
    rows = distinct_clustered(fact.filter(F.col("customer_id").isNotNull()), METRICS_CLUSTERING)
    return rfm_scores(rfm_metrics(rows, as_of)).select("customer_id", "rfm_overall")


def rfm_code_transition(
    fact_2019: DataFrame, fact_2020: DataFrame, as_of_2019: str = "2019-12-31", as_of_2020: str = "2020-12-31"
) -> DataFrame:
    """How customers move between RFM codes from one yearly snapshot to the next."""
    a = rfm_snapshot(fact_2019, as_of_2019).withColumnRenamed("rfm_overall", "code_2019")
    b = rfm_snapshot(fact_2020, as_of_2020).withColumnRenamed("rfm_overall", "code_2020")
    both = a.join(b, "customer_id", "full")
    return both.groupBy("code_2019", "code_2020").agg(F.count(F.lit(1)).alias("customers"))


UNSEGMENTED = "unsegmented"


def rfm_segment_migration(
    fact_2019: DataFrame,
    fact_2020: DataFrame,
    lookup: DataFrame,
    as_of_2019: str = "2019-12-31",
    as_of_2020: str = "2020-12-31",
) -> DataFrame:
    """Customers moving between segments from the 2019 snapshot to the 2020 snapshot.

    A segment is NULL when the customer is absent from that snapshot and
    ``unsegmented`` when their code has no lookup row. A code listed under two
    segments counts its customers under both.
    """

    def segmented(fact: DataFrame, as_of: str, name: str) -> DataFrame:
        codes = rfm_snapshot(fact, as_of)
        joined = codes.join(lookup, codes["rfm_overall"] == lookup["scores"], "left")
        return joined.select(
            codes["customer_id"], F.coalesce(lookup["segment"], F.lit(UNSEGMENTED)).alias(name)
        )

    a = segmented(fact_2019, as_of_2019, "segment_2019")
    b = segmented(fact_2020, as_of_2020, "segment_2020")
    both = a.join(b, "customer_id", "full")
    return both.groupBy("segment_2019", "segment_2020").agg(
        F.countDistinct("customer_id").alias("customers")
    )


def _snapshot_sql(table: str, as_of: str) -> str:
    return f"""
SELECT customer_id,
       CAST(DATE '{as_of}' - CAST(max(transaction_time) AS DATE) AS INTEGER) AS recency,
       count(DISTINCT transaction_id) AS frequency, CAST(sum(charged_amount) AS BIGINT) AS monetary
FROM (SELECT DISTINCT * FROM {table}) f WHERE status_id = 1 AND customer_id IS NOT NULL
GROUP BY customer_id"""


RFM_CODE_TRANSITION_SQL = f"""
WITH a AS ({_scores_sql(_snapshot_sql('fact_transaction_2019', '2019-12-31'))}),
b AS ({_scores_sql(_snapshot_sql('fact_transaction_2020', '2020-12-31'))})
SELECT a.rfm_overall AS code_2019, b.rfm_overall AS code_2020, count(*) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""


def _goodness(col: str, negate: bool) -> F.Column:
    """A long where larger is better and NULL is worst, for approximate cut points."""
    c = F.col(col).cast("long")
    value = -c if negate else c
    return F.coalesce(value, F.lit(-(2**63)).cast("long"))


def approx_rfm_scores(metrics: DataFrame, tiles: int = 5, accuracy: int = 1000) -> DataFrame:
    """Quintile scores from approximate cut points (rank error about 1/``accuracy``).

    One aggregation finds all cut points with ``percentile_approx``; scoring is
    then a per-row comparison with a handful of literals, so no ordering or
    ranking pass over the customers is needed at all.
    """
    metrics = written(metrics, "rfm-metrics")
    qs = [k / tiles for k in range(1, tiles)]
    specs = [("recency", True, "r_score"), ("frequency", False, "f_score"), ("monetary", False, "m_score")]
    cuts = metrics.agg(
        *[F.percentile_approx(_goodness(c, neg), qs, accuracy).alias(s) for c, neg, s in specs]
    ).first()
    out = metrics
    for c, neg, s in specs:
        g = _goodness(c, neg)
        points = cuts[s] or []
        score = F.lit(1)
        for p in points:
            score = score + F.when(g > F.lit(p), 1).otherwise(0)
        out = out.withColumn(s, score.cast("int"))
    return out.withColumn(
        "rfm_overall",
        F.concat_ws("", *[F.col(s).cast("string") for _, _, s in specs]),
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_scores_sql(_snapshot_sql('fact_transaction_2019', '2019-12-31'))}),
b AS ({_scores_sql(_snapshot_sql('fact_transaction_2020', '2020-12-31'))}),
sa AS (SELECT a.customer_id, coalesce(l.segment, 'unsegmented') AS segment_2019
       FROM a LEFT JOIN segment_scores l ON l.scores = a.rfm_overall),
sb AS (SELECT b.customer_id, coalesce(l.segment, 'unsegmented') AS segment_2020
       FROM b LEFT JOIN segment_scores l ON l.scores = b.rfm_overall)
SELECT sa.segment_2019, sb.segment_2020,
       count(DISTINCT coalesce(sa.customer_id, sb.customer_id)) AS customers
FROM sa FULL OUTER JOIN sb ON sa.customer_id = sb.customer_id
GROUP BY 1, 2
"""
