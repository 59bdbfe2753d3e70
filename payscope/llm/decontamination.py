"""Benchmark decontamination: find benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words, and a document is
hit wherever it holds a whole window. Instead of comparing every window with
every position, each window is looked up by its rarest shingle alone: a
document that holds the window must hold that shingle at a known place in it.
Length and position rule out most of what is left, and the words themselves
decide the rest. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, read_table, saved

#: Words of lower-case letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHINGLE_WORDS = 3
#: The key of the one extra position that stands for the document as a whole.
WHOLE = 0


def _words(text: str) -> Column:
    """The words of a text with A-Z lower-cased; texts in plain ASCII take the faster way."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _passage(words: str, start: str, length: str) -> Column:
    """The words from 0-based ``start`` on, joined by spaces."""
    return F.array_join(F.slice(words, F.expr(f"{start} + 1"), F.col(length)), " ")


def _shingle(words: str, at: str, size: int) -> Column:
    """Key of the ``size`` words from 0-based ``at`` on; equal words give equal keys."""
    return F.xxhash64(*(F.get(words, F.expr(f"{at} + {i}")) for i in range(size)))


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window: window_id, passage, length, and the item_ids that hold it."""
    items = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    return (
        items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("start", F.explode(F.expr("sequence(0, size(words) - length)")))
        .groupBy(_passage("words", "start", "length").alias("passage"), "length")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("window_id", F.monotonically_increasing_id())
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window_id, length, offset, size, shingle) for every shingle of every window."""
    cut = (
        windows.select("window_id", "length", F.split("passage", " ").alias("words"))
        .withColumn("size", F.least("length", F.lit(SHINGLE_WORDS)))
        .withColumn("offset", F.explode(F.expr("sequence(0, length - size)")))
    )
    key = F.lit(None).cast("bigint")
    for size in range(1, SHINGLE_WORDS + 1):
        key = F.when(F.col("size") == size, _shingle("words", "offset", size)).otherwise(key)
    return cut.select("window_id", "length", "offset", "size", key.alias("shingle"))


def _shingle_hits(docs: DataFrame, wanted: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """Every place in ``docs`` that holds one of the ``wanted`` shingles, with the words around it.

    One more row a document, with the shingle ``WHOLE``, carries its number of words.
    """
    placed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words")
    ).select(
        "*",
        F.size("words").alias("n_words"),
        F.posexplode(F.array_append("words", F.lit(""))).alias("position", "word"),
    )
    keys = [
        F.when(F.expr(f"position + {size} <= n_words"), _shingle("words", "position", size))
        for size in sizes
    ]
    whole = F.when(F.expr("position = n_words"), F.lit(WHOLE).cast("bigint"))
    keys[0] = F.coalesce(whole, keys[0])
    shingle = keys[0] if len(keys) == 1 else F.explode(F.array(*keys))
    known = wanted.union(docs.sparkSession.range(WHOLE, WHOLE + 1).toDF("shingle")).distinct()
    first = F.greatest(F.lit(0), F.col("position") - (window - 1))
    return (
        placed.withColumn("shingle", shingle)
        .join(broadcast_if_small(saved(known, "shingles")), "shingle")
        .withColumn("first", first)
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "position",
            "shingle",
            "first",
            F.when(F.col("position") < F.col("n_words"), F.expr(f"slice(words, first + 1, {2 * window})"))
            .alias("around"),
        )
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> tuple[DataFrame, DataFrame]:
    """((doc_id, text_key, start, length, item_ids) of every window found, (doc_id, text_key, n_words)).

    ``start`` counts words from 0. ``text_key`` tells apart rows that repeat a
    doc_id with another text. The second table has a row for every document.
    """
    windows = saved(_windows(benchmark, window_words), "windows")
    shingles = saved(_window_shingles(windows), "window-shingles")
    sizes = sorted(row["size"] for row in shingles.select("size").distinct().collect())
    hits = saved(
        _shingle_hits(docs, shingles.select("shingle"), sizes or [SHINGLE_WORDS], window_words),
        "shingle-hits",
    )
    inside = hits.where("position < n_words")
    seen = inside.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("seen", F.lit(0)), "offset"))
    prefixes = (
        shingles.join(seen, "shingle", "left")
        .groupBy("window_id", "length")
        .agg(rarest.alias("rarest"))
        .select("window_id", "length", "rarest.*")
        .join(windows.drop("length"), "window_id")
    )
    candidates = (
        inside.join(saved(prefixes, "prefixes"), "shingle")
        .withColumn("start", F.expr("position - offset"))
        .where("start >= 0 and start + length <= n_words")
        .where(_passage("around", "start - first", "length") == F.col("passage"))
    )
    return (
        candidates.select("doc_id", "text_key", "start", "length", "item_ids"),
        hits.where("position = n_words").select("doc_id", "text_key", "n_words"),
    )


def _covered(spans: str) -> Column:
    """How many positions the (start, length) spans cover together."""

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(span["start"], state["end"]))
        return F.struct(
            F.greatest(end, state["end"]).alias("end"), (state["covered"] + new).alias("covered")
        )

    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return F.aggregate(F.sort_array(spans), zero, add, lambda state: state["covered"])


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """One row per row of ``docs`` with what it shares with ``benchmark`` (item_id, text).

    n_words: the document's words; n_hit: those inside an occurrence of a
    window; n_items: items with such windows; items_sha256: digest of their
    sorted ids; contaminated: whether any word is hit. A null or empty text has
    no words. An item shorter than a window is one window; one without words
    has none. Rows that repeat a doc_id are judged each by its own text.
    """
    passages, rows = find_passages(docs, benchmark, window_words)
    found = (
        passages.groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("items"),
        )
        .select(
            F.col("doc_id").alias("found_id"),
            F.col("text_key").alias("found_key"),
            _covered("spans").cast("bigint").alias("n_hit"),
            F.sort_array("items").alias("items"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, same, "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    found, _ = find_passages(docs, benchmark, window_words)
    hit = saved(found.select("doc_id", "text_key").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(broadcast_if_small(hit), same, "left_anti")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all documents by all benchmark items, in 10-word windows."""
    return contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
