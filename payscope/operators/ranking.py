"""Exact positions and tiles in a total order, computed without a single-partition window.

``Window.orderBy`` with no partitioning moves every row into one task. Here the
ordered rows are cut into key ranges whose split points come from a bounded
sample and are fixed as literals, so every evaluation assigns the same range.
Each range is counted (a tiny table), the counts are turned into offsets and
broadcast, and a row's position is its range offset plus its row number inside
the range. Ranges are balanced because the order always ends in a unique
tie-breaker: one hot metric value is still spread over many ranges.

Positions may be computed within groups (``group_by``); the group columns
become the leading part of the order, so groups are also spread over ranges.

Built on this: top-percent cuts and weighted running totals (for exact
percentiles and ``RANK``).

Equal-count tiles (``NTILE``) need no position for every row. The same key ranges
tell where each tile begins; only the rows of those ranges are sorted, to find the
first key of each tile. All rows are then compared with these few keys.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.session import shuffle_partitions, written

# Sampled keys per range used to choose split points.
SAMPLE_PER_RANGE = 24

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class SortKey:
    """One column of an ordering with its direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def _normalised_fields(df: DataFrame, keys: list[SortKey]) -> list[Column]:
    """Per key: a NULL rank and a NULL-free value whose ascending order is the requested one."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, k in enumerate(keys):
        c = F.col(k.column)
        dtype = types[k.column]
        null_rank = F.when(c.isNull(), 0 if k.nulls_go_first else 1).otherwise(
            1 if k.nulls_go_first else 0
        )
        if isinstance(dtype, _INTEGRAL):
            v = c.cast("long")
            v = F.bitwise_not(v) if k.descending else v
            v = F.coalesce(v, F.lit(0).cast("long"))
        elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            v = F.unix_micros(c.cast("timestamp")) if isinstance(dtype, T.TimestampType) else (
                F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
            )
            v = F.bitwise_not(v) if k.descending else v
            v = F.coalesce(v, F.lit(0).cast("long"))
        elif isinstance(dtype, T.DateType):
            v = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long")
            v = F.bitwise_not(v) if k.descending else v
            v = F.coalesce(v, F.lit(0).cast("long"))
        elif isinstance(dtype, T.StringType) and not k.descending:
            v = F.coalesce(c, F.lit(""))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            v = c.cast("double")
            v = -v if k.descending else v
            v = F.coalesce(v, F.lit(0.0))
        else:
            raise TypeError(f"unsupported sort key {k} of type {dtype.simpleString()}")
        fields.append(null_rank.cast("int").alias(f"n{i}"))
        fields.append(v.alias(f"v{i}"))
    return fields


def _range_of(key: Column, splits: list[tuple], template: T.StructType) -> Column:
    """Index of the key range holding ``key``: the number of split points ``<= key``.

    All split points travel in one literal, and each row finds its range in
    steps of falling powers of two.
    """
    rows = [dict(zip(template.fieldNames(), split)) for split in splits]
    points = F.from_json(F.lit(json.dumps(rows)), T.ArrayType(template))
    steps = [1 << i for i in reversed(range(len(splits).bit_length()))]

    def step(at: Column, by: Column) -> Column:
        fits = (at + by <= len(splits)) & (F.get(points, at + by - 1) <= key)
        return F.when(fits, at + by).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step) if steps else F.lit(0)


def _choose_splits(keyed: DataFrame, n: int, ranges: int) -> list[tuple]:
    fraction = min(1.0, ranges * SAMPLE_PER_RANGE / max(n, 1))
    sampled = keyed.select("_key").sample(fraction=fraction, seed=20191231)
    keys = sorted(tuple(r[0]) for r in sampled.collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges) if keys})


def with_positions(
    df: DataFrame,
    order: list[SortKey],
    group_by: list[str] | tuple[str, ...] = (),
    position_col: str = "position",
    size_col: str | None = None,
    weight_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its ``group_by`` group.

    The order must be total (end it in a unique column); rows that tie on
    every key get distinct but arbitrary positions. With ``weight_col`` the
    position becomes the running total of the weights up to and including the
    row. ``size_col`` receives the group's row count (or weight total).
    The keyed input is written to the work folder, because it is read for the
    count, the sample, the range totals and the result. There are as many key
    ranges as shuffle partitions unless ``ranges`` says otherwise.
    """
    group_by = list(group_by)
    keys = [asc(g) for g in group_by] + list(order)
    keyed = df.withColumn("_key", F.struct(*_normalised_fields(df, keys)))
    template = keyed.schema["_key"].dataType
    keyed = written(keyed, "ranked")
    splits = _choose_splits(keyed, keyed.count(), ranges or shuffle_partitions(df.sparkSession))
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")

    ranged = keyed.withColumn("_range", _range_of(F.col("_key"), splits, template))
    inside = Window.partitionBy("_range", *group_by).orderBy("_key")
    if weight_col:
        local = F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    else:
        local = F.row_number().over(inside).cast("long")
    ranked = ranged.withColumn("_local", local)

    if not group_by:
        # At most ``ranges`` counts: turn them into literal offsets, no join needed.
        totals = {
            r["_range"]: r["_count"] or 0
            for r in ranged.groupBy("_range").agg(F.sum(weight).alias("_count")).collect()
        }
        offsets, running = [], 0
        for i in range(len(splits) + 1):
            offsets.append(running)
            running += totals.get(i, 0)
        table = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
        offset = F.get(table, F.col("_range"))
        out = ranked.select(
            *[F.col(c) for c in df.columns],
            (offset + F.col("_local")).alias(position_col),
            F.lit(running).cast("long").alias("_size"),
        )
    else:
        counts = ranged.groupBy("_range", *group_by).agg(F.sum(weight).alias("_count"))
        earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets_df = counts.select(
            "_range",
            *group_by,
            F.coalesce(F.sum("_count").over(earlier), F.lit(0).cast("long")).alias("_offset"),
            F.sum("_count").over(Window.partitionBy(*group_by)).alias("_size"),
        )
        cond = [ranked["_range"] == offsets_df["_range"]] + [
            ranked[g].eqNullSafe(offsets_df[g]) for g in group_by
        ]
        joined = ranked.join(offsets_df, reduce(lambda a, b: a & b, cond), "inner")
        out = joined.select(
            *[ranked[c] for c in df.columns],
            (offsets_df["_offset"] + ranked["_local"]).alias(position_col),
            offsets_df["_size"].alias("_size"),
        )
    if size_col:
        out = out.withColumnRenamed("_size", size_col)
    else:
        out = out.drop("_size")
    return out


def _tile_starts(size: int, tiles: int) -> list[int]:
    """Positions at which tiles 2, 3, ... begin among ``size`` rows; empty tiles have none.

    The first ``size mod tiles`` tiles hold one extra row, as SQL ``NTILE`` does.
    """
    each, extra = divmod(size, tiles)
    return [t * each + min(t, extra) + 1 for t in range(1, min(tiles, size))]


def _first_keys(
    keyed: DataFrame, keys: list[str], tiles: int, group: str, ranges: int
) -> dict[tuple[int, object], list[tuple]]:
    """The key with which each tile after the first begins, by (number of the key column, group)."""
    share = min(1.0, ranges * SAMPLE_PER_RANGE / max(keyed.count(), 1))
    sample = keyed.select(*keys).sample(fraction=share, seed=20191231).collect()

    def in_range(key: str) -> Column:
        found = sorted(tuple(row[key]) for row in sample)
        splits = sorted({found[i * len(found) // ranges] for i in range(1, ranges) if found})
        return _range_of(F.col(key), splits, keyed.schema[key].dataType)

    # One row for each row and key column, which holds that key alone.
    rows = keyed.select(
        group,
        F.posexplode(F.array(*map(in_range, keys))).alias("_order", "_range"),
        *keys,
    ).select(
        group, "_order", "_range", *(F.when(F.col("_order") == i, F.col(k)).alias(k) for i, k in enumerate(keys))
    )
    counts = rows.groupBy("_order", group, "_range").count().collect()
    by_group: dict[tuple[int, object], list[tuple[int, int]]] = {}
    for row in counts:
        by_group.setdefault((row["_order"], row[group]), []).append((row["_range"], row["count"]))
    wanted: dict[tuple[int, object, int], list[int]] = {}
    for (order, value), sizes in by_group.items():
        sizes.sort()
        ends = list(accumulate(count for _, count in sizes))
        for start in _tile_starts(ends[-1], tiles):
            at = bisect_left(ends, start)
            wanted.setdefault((order, value, sizes[at][0]), []).append(start - ends[at] + sizes[at][1])
    if not wanted:
        return {}
    kind = keyed.schema[group].dataType.simpleString()
    asked = keyed.sparkSession.createDataFrame(
        [(*at, places) for at, places in wanted.items()],
        f"_in_order int, _in_group {kind}, _in_range int, _places array<int>",
    )
    same = (F.col("_order") == F.col("_in_order")) & (F.col("_range") == F.col("_in_range"))
    same &= F.col(group).eqNullSafe(F.col("_in_group"))
    inside = Window.partitionBy("_order", group, "_range").orderBy(*keys)
    found = (
        rows.join(F.broadcast(asked), same)
        .withColumn("_place", F.row_number().over(inside))
        .where(F.array_contains("_places", F.col("_place")))
        .select("_order", group, *keys)
        .collect()
    )
    first: dict[tuple[int, object], list[tuple]] = {}
    for row in found:
        first.setdefault((row["_order"], row[group]), []).append(tuple(row[keys[row["_order"]]]))
    return {at: sorted(own) for at, own in first.items()}


def with_tiles(
    df: DataFrame,
    orders: dict[str, list[SortKey]],
    tiles: int,
    group_by: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add an equal-count tile number (``NTILE(tiles)``) for each of ``orders``, named by its key.

    ``df`` is read several times, so it should be a table or ``written``. Orders
    must be total: rows that tie on every key share a tile. With ``group_by``,
    tiles are counted within each of its values, which must be few: the keys
    at which tiles begin pass through the driver.
    """
    names, keys = list(orders), [f"_key{i}" for i in range(len(orders))]
    group = "_group"
    own_group = F.col(group_by) if group_by else F.lit(0)
    keyed = df.withColumns(
        {group: own_group} | {k: F.struct(*_normalised_fields(df, order)) for k, order in zip(keys, orders.values())}
    )
    first = _first_keys(keyed, keys, tiles, group, ranges or shuffle_partitions(df.sparkSession))
    if not group_by:
        scores = {
            name: (_range_of(F.col(k), first.get((i, 0), []), keyed.schema[k].dataType) + 1).cast("int")
            for i, (name, k) in enumerate(zip(names, keys))
        }
        return keyed.withColumns(scores).select(*df.columns, *names)
    values = {value for _, value in first}
    table = T.StructType(
        [T.StructField("_of", keyed.schema[group].dataType)]
        + [T.StructField(f"_first{i}", T.ArrayType(keyed.schema[k].dataType)) for i, k in enumerate(keys)]
    )
    rows = [(value, *(first.get((i, value), []) for i in range(len(keys)))) for value in values]
    cuts = F.broadcast(df.sparkSession.createDataFrame(rows, table))

    def score(i: int) -> Column:
        passed = [F.when(F.get(f"_first{i}", F.lit(t)) <= F.col(keys[i]), 1).otherwise(0) for t in range(tiles - 1)]
        return reduce(lambda a, b: a + b, passed, F.lit(1))

    return keyed.join(cuts, F.col(group).eqNullSafe(F.col("_of")), "left").select(
        *df.columns, *(score(i).cast("int").alias(name) for i, name in enumerate(names))
    )


def percent_cut(size: Column, percent: int) -> Column:
    """``ceil(size * percent / 100)`` in exact integer arithmetic."""
    return F.floor((size * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")


def top_percent(
    df: DataFrame,
    order: list[SortKey],
    percent: int,
    group_by: list[str] | tuple[str, ...] = (),
    position_col: str = "position",
) -> DataFrame:
    """Keep the first ``ceil(n * percent / 100)`` rows of each group in ``order``."""
    ranked = with_positions(df, order, group_by, position_col=position_col, size_col="_n")
    return ranked.filter(F.col(position_col) <= percent_cut(F.col("_n"), percent)).drop("_n")


def top_n_per_group(
    df: DataFrame,
    group_by: list[str],
    order: list[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """First ``n`` rows per group.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group contributes at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).filter(
        F.col(position_col) <= n
    )
