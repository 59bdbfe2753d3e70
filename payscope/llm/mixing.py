"""Mix sources to target weights along a curriculum that changes over training.

Every source has a weight that rises or falls during training. Integrated over
time, the schedule says how many words of a source are wanted by any moment.
Laying a source's documents end to end, and inverting that demand at the word
where a document begins, gives the moment at which it is due. Sources with more
demand than words repeat their documents; those with less leave some out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, read_table, saved
from payscope.operators.ranking import asc, with_positions
from payscope.session import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: How a source's weight moves: from 1 - slope at the start to 1 + slope at the end, times the
#: weight. Heavily weighted sources lead, lightly weighted ones gain towards the end.
SLOPES = (-0.25, 0.0, 0.5)
MAX_REPEATS = 3
BUCKETS_PER_PARTITION = 4


def _repeating(values: Sequence[float], rank: str) -> Column:
    """The value for a rank counted from 1, starting over when the values run out."""
    table = F.array(*(F.lit(float(v)) for v in values))
    return F.get(table, F.expr(f"({rank} - 1) % {len(values)}"))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    slopes: Sequence[float] = SLOPES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size, target and slope.

    Targets share all words by weight. None exceeds ``max_repeats`` times its
    source; the excess goes to the others by weight. A level L fits if every
    source takes the smaller of its limit and L times its weight: taking the
    sources in the order in which they reach their limits, L is the highest
    level that the words left by the earlier ones allow.
    """
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", _repeating(weights, "rank"))
        .withColumn("slope", _repeating(slopes, "rank"))
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    everyone = Window.partitionBy()
    here_on = Window.orderBy(F.expr("most / weight"), "rank").rowsBetween(
        0, Window.unboundedFollowing
    )
    earlier = Window.orderBy(F.expr("most / weight"), "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(here_on))
    target = F.least("most", F.col("weight") * F.max("level").over(everyone))
    return level.select("source", "source_size", target.alias("target"), "slope")


def _due(share: Column, slope: Column) -> Column:
    """When a source has been asked for ``share`` of its words; both run from 0 to 1.

    The weight 1 + slope * (2t - 1) adds up to (1 - slope) t + slope t^2 by
    time t; this is the root of that equation, in a form that holds at slope 0.
    """
    start = 1 - slope
    return 2 * share / (start + F.sqrt(start * start + 4 * slope * share))


def _placed(docs: DataFrame, max_repeats: int) -> DataFrame:
    """Every row of ``docs``, as ``doc``, with its size, its source's target and its place in the source.

    ``times`` is how often the mix takes it: a repeat counts if at least half of
    it lies before the target. Sources are laid out in buckets of bounded size.
    """
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.col("source").alias("of"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text").alias("spread"),
    ).withColumn("bucket", F.shiftright(F.shiftrightunsigned("spread", 33) * F.lit(buckets), 31))
    sizes = saved(rows.groupBy("of", "bucket").agg(F.sum("size").alias("size")), "bucket-sizes")
    targets = source_targets(sizes.withColumnRenamed("of", "source"), max_repeats=max_repeats)
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("of").alias("name"),
        F.col("bucket").alias("in"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"),
    )
    table = saved(offsets.join(saved(targets, "targets"), F.col("name").eqNullSafe(F.col("source"))), "offsets")
    within = Window.partitionBy("of", "bucket").orderBy("spread", "size")
    before = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    same = F.col("of").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("in"))
    placed = (
        rows.withColumn("before", before)
        .join(broadcast_if_small(table), same)
        .withColumn("start", F.col("before") + F.col("offset"))
    )
    middle = F.col("start") + F.col("size") / 2
    times = sum(
        ((middle + F.col("source_size") * repeat <= F.col("target")).cast("int") for repeat in range(max_repeats)),
        F.lit(0),
    )
    return placed.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0)).drop("name", "in", "of")


def _position(repeat: Column) -> Column:
    """When a document is due for the time numbered ``repeat``, from 0 on."""
    share = (F.col("start") + repeat * F.col("source_size")) / F.col("target")
    return _due(F.least(F.lit(1.0), share), F.col("slope"))


def mixing_plan(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per row of ``docs``: its size, its source's target, and what the mix takes.

    size counts words; a null text has none. taken counts words with repeats; a
    document is taken whole or not at all, so a source misses its target by
    half a document at most. first_position is when the document is first due,
    from 0 to 1, or null if it is left out.
    """
    return _placed(docs.select("doc_id", "text", "source"), max_repeats).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("times") * F.col("size")).alias("taken"),
        F.when(F.col("times") > 0, _position(F.lit(0))).alias("first_position"),
    )


def mixed(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is due, in order.

    Rows without words are left out. Rows that repeat another one are documents
    of their own.
    """
    due = (
        _placed(docs, max_repeats)
        .where("times > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .select("doc", "spread", _position(F.col("repeat")).alias("position"))
    )
    return due.orderBy("position", "spread").select("doc.*")


def mixing_order(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``mixing_plan`` with first_place: where the mix has the document first.

    All documents and their repeats are put in the order in which they are due.
    Places count from 1; a document that is left out has none.
    """
    due = (
        _placed(docs.select("doc_id", "text", "source"), max_repeats)
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.greatest("times", F.lit(1)) - 1)))
        .withColumn("position", F.when(F.col("times") > 0, _position(F.col("repeat"))))
        .select("doc.doc_id", "size", "source_size", "target", "times", "repeat", "position", "spread")
    )
    order = [asc("position", nulls_first=False), asc("spread"), asc("doc_id"), asc("repeat")]
    return (
        with_positions(due, order, position_col="place")
        .where("repeat = 0")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("times") * F.col("size")).alias("taken"),
            F.col("position").alias("first_position"),
            F.when(F.col("times") > 0, F.col("place")).alias("first_place"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed: sources weigh 5, 2, 1 in turn and repeat at most three times."""
    return mixing_order(read_table(spark, data_dir, "documents"))
