"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers. A posting is one component of one vector,
and its impact is the component's size. A block's postings are filed in segments
by impact, halving from one segment to the next. A search adds up segments from
the highest impact down and knows, from the length of what is still unread, how
far every score can move. It stops when that proves all but a few vectors out of
the top k, and scores those few exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.common import read_table, saved

SCALE = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
#: Queries that run through a block's segments together.
TOGETHER = 256
#: A search stops reading when at most this many times k vectors can still be in the top k.
FEW = 8


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with each component x as floor(256 x).

    Vectors that are null or hold null or non-finite components are left out,
    as are rows without a vec_id. A row that repeats another counts once.
    """
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select("vec_id", whole.alias("vector"))
        .distinct()
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _width(column: pa.ChunkedArray) -> int:
    return int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0))


class ImpactIndex:
    """The postings of a block of vectors, in segments of falling impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        impact = np.frexp(np.abs(vectors))[1]
        squares, left = vectors**2, (vectors**2).sum(axis=1)
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        for level in sorted(set(impact[vectors != 0].tolist()), reverse=True):
            inside = (impact == level) & (vectors != 0)
            left = np.maximum(0, left - np.where(inside, squares, 0).sum(axis=1))
            self.segments.append((np.where(inside, vectors, 0).T.copy(), np.sqrt(left)))

    def possible(self, queries: np.ndarray, banned: np.ndarray, k: int) -> np.ndarray:
        """Which vectors (columns) can be among the k best of each query (rows).

        ``banned`` marks pairs that don't count. The bound on what is unread is
        widened a little, so that rounding can't exclude a member.
        """
        scores = np.zeros(banned.shape)
        maybe = ~banned
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        for postings, unread in self.segments:
            scores += queries @ postings
            slack = lengths * unread * (1 + 1e-9) + 1e-9 * np.abs(scores)
            if banned.shape[1] > k:
                sure = np.where(banned, -np.inf, scores - slack)
                least = -np.partition(-sure, k - 1, axis=1)[:, k - 1 : k]
                maybe = ~banned & (scores + slack >= least)
            if maybe.sum() <= FEW * k * len(queries):
                break
        return maybe


def _search(key: tuple, queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best of one block of vectors for each of one block of queries."""
    width = max(_width(queries["vector"]), _width(vectors["vector"]))
    ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    table, wanted = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
    index = ImpactIndex(table)
    exact, exact_wanted = table.astype(np.int64), wanted.astype(np.int64)
    found = []
    for start in range(0, len(asked) if len(ids) else 0, TOGETHER):
        part = slice(start, start + TOGETHER)
        maybe = index.possible(wanted[part], asked[part, None] == ids, k)
        for row in range(len(maybe)):
            at = np.flatnonzero(maybe[row])
            scores = exact[at] @ exact_wanted[start + row]
            best = np.lexsort((ids[at], -scores))[:k]
            found.append((np.full(len(best), asked[start + row]), ids[at][best], scores[best]))
    columns = zip(*found) if found else ([np.zeros(0, np.int64)] for _ in range(3))
    return pa.table(
        {name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), columns)}
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row of ``vectors``.

    Takes (vec_id, embedding) and returns query_id, rank from 1, vec_id and the
    integer score. Ties go to the smaller vec_id; a vector never finds itself;
    a query gets fewer rows if there are fewer other vectors. Every block of
    queries meets every block of vectors, and only the k best of each leave it.
    """
    table = saved(quantised(vectors), "quantised-vectors")
    queries = table.where(is_query)
    blocks = -(-table.count() // BLOCK_VECTORS) or 1
    parts = -(-queries.count() // BLOCK_QUERIES) or 1

    def spread(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    asked = spread(queries, "part", parts, "block", blocks).groupBy("block", "part")
    held = spread(table, "block", blocks, "part", parts).groupBy("block", "part")
    found = asked.cogroup(held).applyInArrow(
        lambda key, q, v: _search(key, q, v, k), "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
