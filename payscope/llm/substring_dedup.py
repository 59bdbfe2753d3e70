"""Exact removal of long strings that repeat anywhere in a corpus, by a suffix array.

A corpus has as many suffixes as bytes, but a repeated string can be found from
few of them. In every window of text the position with the smallest hash is an
anchor; two equal strings have their anchors at the same place. So only the
suffixes at anchors are sorted, each with the text on its left beside it.

The sort is a distributed merge sort of strings that share long prefixes. Each
task sorts its suffixes into a run and cuts it by ranges. A run is sent
front-coded: how much a suffix shares with the one before it, and the rest. The
runs of a range are merged by a loser tree that remembers how much each
contender shares with the last winner and compares only what follows. What
neighbours share in the merged order, on the right of their anchors, and what
the texts on the left share decide which strings repeat.

Ranges are cut so that each holds a bounded number of suffixes. Where a passage
is so common that its suffixes alone would fill a range, its strings are counted
by their fingerprints instead, which tasks add up before they send them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, read_table, saved
from payscope.session import shuffle_partitions

LENGTH = 200
#: Starts of a string among which its anchor is chosen.
REACH = 100
#: What two suffixes share at least if they lie in equal strings.
CORE = LENGTH - REACH + 1
WIDTH = REACH - 1 + LENGTH
#: Bits of the table that tells which suffixes may repeat. Its size is fixed: with more text it
#: rules out less, and the sort decides all the same.
FILTER_BITS, PIECE_BITS = 28, 20
#: Cuts between ranges are chosen from so many suffixes, or so many a range if that is more.
SPLITTERS_FROM, SPLITTERS_EACH = 20_000, 20
#: One in so many cores brings its text along, to cut ranges by.
DRAWN = 16
#: Suffixes that a range holds on average at most, and anchors with one core that are still sorted.
RANGE, COMMON = 1 << 15, 1 << 14
#: Bytes of text whose anchors are worked on at once, and suffixes of one run.
BLOCK, RUN = 1 << 20, 1 << 16
GOLDEN = 0x9E3779B97F4A7C15
#: The factors of the two fingerprints of a string; both are odd.
PRINTS = (GOLDEN, 0xD6E8FEB86659FD93)


def _factors(n: int) -> np.ndarray:
    """Powers of an odd number, one for each place in what a fingerprint covers."""
    return np.cumprod(np.full(n, np.uint64(GOLDEN)), dtype=np.uint64)


def anchors(text: np.ndarray) -> np.ndarray:
    """The anchors of every string of ``LENGTH`` bytes in ``text``."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64)
    grams = np.ndarray(len(text) - 7, "<u8", text, strides=1) * np.uint64(GOLDEN)
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < REACH:
        step = min(span, REACH - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    found = least[: len(text) - LENGTH + 1] & np.uint64(0xFFFFFFFF)
    # The least place moves only forward with the window.
    return found[np.append(True, found[1:] != found[:-1])].astype(np.int64)


def contexts(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchors, the text around each, the first and last string that holds it), in blocks.

    A string is numbered by how far it starts before its anchor. Text beyond the
    document's edges is filled with zeros and belongs to no string.
    """
    padded = np.concatenate([np.zeros(REACH - 1, np.uint8), text, np.zeros(LENGTH, np.uint8)])
    around, last = np.ndarray((len(padded) - WIDTH + 1, WIDTH), np.uint8, padded, strides=(1, 1)), -1
    for start in range(0, len(text) - LENGTH + 1, BLOCK):
        at = anchors(text[start : start + BLOCK + LENGTH - 1]) + start
        at = at[at > last]
        if len(at):
            last = at[-1]
            edges = np.maximum(0, at + LENGTH - len(text)), np.minimum(REACH - 1, at)
            yield at, around[at], np.stack(edges, axis=1).astype(np.uint8)


def _cores(around: np.ndarray) -> np.ndarray:
    """A fingerprint of what every string through the anchor holds on its right."""
    right = around[:, REACH - 1 : REACH - 1 + CORE]
    # Eight bytes at a time; the last eight overlap those before.
    words = np.concatenate([right[:, : CORE // 8 * 8], right[:, -8:]], axis=1).view("<u8")
    words = (words ^ words >> np.uint64(32)) * np.uint64(GOLDEN)
    mixed = ((words ^ words >> np.uint64(29)) * _factors(words.shape[1])).sum(axis=1, dtype=np.uint64)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(GOLDEN)


def _starts(around: np.ndarray) -> np.ndarray:
    """The bytes of each core, as strings in the order of the suffixes."""
    return np.ascontiguousarray(around[:, REACH - 1 : REACH - 1 + CORE]).view(f"S{CORE}")[:, 0]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """[row keys, anchors, contexts, limits] of the texts of all batches, in blocks."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary())):
            for at, around, limits in contexts(np.frombuffer(text.as_py() or b"", np.uint8)):
                held.append((np.full(len(at), row, np.int64), at, around, limits))
                size += len(at)
                if size * REACH // 2 >= BLOCK:
                    yield [np.concatenate(column) for column in zip(*held)]
                    held, size = [], 0
    if held:
        yield [np.concatenate(column) for column in zip(*held)]


def _cuts(repeated: DataFrame) -> np.ndarray:
    """Where to cut the sorted suffixes into ranges, none of which grows with the text."""
    sorted_ones = repeated.where(F.col("times") <= COMMON)
    row = sorted_ones.agg(F.count("*").alias("cores"), F.sum("times").alias("suffixes")).first()
    ranges = max(shuffle_partitions(repeated.sparkSession), -(-(row["suffixes"] or 0) // RANGE))
    chance = DRAWN * max(SPLITTERS_FROM, SPLITTERS_EACH * ranges) / max(row["cores"], 1)
    drawn = sorted_ones.where("start is not null").where(
        F.pmod(F.xxhash64("core"), F.lit(1 << 20)) < chance * (1 << 20)
    )
    sample = sorted((bytes(r["start"]), r["times"]) for r in drawn.select("start", "times").collect())
    if not sample:
        return np.zeros(0, f"S{CORE}")
    ends = np.cumsum([times for _, times in sample])
    at = np.searchsorted(ends, ends[-1] * np.arange(1, ranges) / ranges)
    return np.unique(np.array([start for start, _ in sample], f"S{CORE}")[at])


def _repeated_cores(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a bit table of the cores that occur more than once, the most common cores, cuts of ranges)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, around, _ in _anchored(batches):
            cores, first, times = np.unique(_cores(around), return_index=True, return_counts=True)
            drawn = (cores >> np.uint64(20)) % np.uint64(DRAWN) == 0
            starts = np.full(len(cores), None, object)
            starts[drawn] = [row.tobytes() for row in around[first[drawn], REACH - 1 : REACH - 1 + CORE]]
            yield pa.record_batch(
                {"core": cores.view(np.int64), "start": pa.array(starts, pa.binary()), "times": times}
            )

    def piece(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PIECE_BITS, np.uint8)
        bits[table["place"].to_numpy() & (1 << PIECE_BITS) - 1] = 1
        return pa.table({"piece": table["piece"][:1], "bits": [np.packbits(bits).tobytes()]})

    repeated = saved(
        texts.mapInArrow(each, "core bigint, start binary, times bigint")
        .groupBy("core", "start")
        .agg(F.sum("times").alias("times"))
        .where("times > 1"),
        "repeated-cores",
    )
    place = F.shiftrightunsigned("core", 64 - FILTER_BITS)
    pieces = (
        repeated.select(place.alias("place"), F.shiftright(place, PIECE_BITS).alias("piece"))
        .distinct()
        .groupBy("piece")
        .applyInArrow(piece, "piece bigint, bits binary")
    )
    table = np.zeros((1 << FILTER_BITS - PIECE_BITS, 1 << PIECE_BITS - 3), np.uint8)
    for row in pieces.toLocalIterator():
        table[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    common = repeated.where(F.col("times") > COMMON).select("core").distinct().toArrow()
    return table.reshape(-1), np.sort(common["core"].to_numpy().view(np.uint64)), _cuts(repeated)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes each row of ``a`` shares with that of ``b``."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1]).astype(np.uint8)


def encode_run(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Front-code sorted suffixes: (length shared with the one before, the rest of each)."""
    shared = np.zeros(len(suffixes), np.uint8)
    shared[1:] = _shared(suffixes[1:], suffixes[:-1])
    return shared.tobytes(), suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def decode_run(shared: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """Each suffix of a run, with the length that it shares with the one before."""
    at, suffix = 0, b""
    for same in shared:
        end = at + LENGTH - same
        suffix, at = suffix[:same] + rest[at:end], end
        yield suffix, same


def _common(a: bytes, b: bytes, start: int) -> int:
    """The length that two suffixes share, if they share ``start`` bytes."""
    while start < LENGTH and a[start : start + 16] == b[start : start + 16]:
        start += 16
    while start < LENGTH and a[start] == b[start]:
        start += 1
    return min(start, LENGTH)


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: (run, length shared with the suffix before) in the order of all.

    Every contender knows what it shares with the last winner. The one that
    shares more comes first; only between equals are bytes compared, and only
    from there on. A leaf's way up the loser tree meets those it must beat.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (b"", -1)
    heads = [next(run, done) for run in runs] + [done] * (size - len(runs))
    suffixes, shared = [h[0] for h in heads], [h[1] for h in heads]

    def first(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser learns what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        same = _common(suffixes[a], suffixes[b], shared[a])
        if same < LENGTH and suffixes[a][same] > suffixes[b][same]:
            a, b = b, a
        shared[b] = same
        return a, b

    losers, players = [0] * size, list(range(size))
    level = size
    while level > 1:
        level //= 2
        results = [first(players[2 * i], players[2 * i + 1]) for i in range(level)]
        players = [winner for winner, _ in results]
        losers[level : 2 * level] = [loser for _, loser in results]
    winner = players[0]
    while shared[winner] >= 0:
        yield winner, shared[winner]
        suffixes[winner], shared[winner] = next(runs[winner], done)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = first(winner, losers[node])
            node //= 2


def _left_shared(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order of the texts read leftwards from the anchors, length each shares with the one before)."""
    backwards = np.ascontiguousarray(left[:, ::-1])
    order = np.argsort(backwards.view(f"S{left.shape[1]}")[:, 0])
    shared = np.zeros(len(left), np.uint8)
    shared[1:] = _shared(backwards[order[1:]], backwards[order[:-1]])
    return order, shared


def repeated_strings(shared: np.ndarray, left: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Which strings through each anchor (by number) occur at another anchor too.

    Takes anchors in the merged order of their suffixes, with what each suffix
    shares with the one before. Suffixes with at least so much in common are
    neighbours, and so are the texts left of the anchors once those are sorted:
    a string repeats where two anchors are in one group on both sides.
    """
    found = np.zeros((len(left), REACH), bool)
    order, before = _left_shared(left)
    on_left = np.empty(len(left), np.int64)
    for number in range(REACH):
        on_left[order] = np.cumsum(before < number)
        on_right = np.cumsum(shared < LENGTH - number)
        rows = np.flatnonzero((limits[:, 0] <= number) & (number <= limits[:, 1]))
        groups = (on_right * (len(left) + 1) + on_left)[rows]
        at = np.argsort(groups)
        same = np.diff(groups[at]) == 0
        found[rows[at[1:][same]], number] = True
        found[rows[at[:-1][same]], number] = True
    return found


def _merge_range(table: pa.Table) -> pa.Table:
    """Merge the runs of one range and return the repeated stretches found at its anchors."""
    runs = [decode_run(a.as_py(), b.as_py()) for a, b in zip(table["shared"], table["rest"])]
    merged = np.fromiter(merge_runs(runs), np.dtype([("run", "<i4"), ("shared", "u1")]))
    # Only suffixes that share enough with a neighbour can lie in a repeated string.
    near = np.append(merged["shared"] >= CORE, False)
    near = np.flatnonzero(near[:-1] | near[1:])
    # Runs are sorted: the merge takes the suffixes of each in the order in which they were sent.
    source = np.empty(len(merged), np.int64)
    source[np.argsort(merged["run"], kind="stable")] = np.arange(len(merged))
    source = source[near]

    def column(name: str, kind: type, width: int) -> np.ndarray:
        values = b"".join(value.as_py() for value in table[name])
        return np.frombuffer(values, kind).reshape(-1, width)[source]

    limits = column("limits", np.uint8, 2)
    found = repeated_strings(merged["shared"][near], column("left", np.uint8, REACH - 1), limits)
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    anchor, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    place = column("places", np.int64, 1)[anchor, 0]
    row = column("rows", np.int64, 1)[anchor, 0]
    return pa.table({"row": row, "start": place - last, "end": place - first + LENGTH})


def _sorted_run(found: list[np.ndarray], splits: np.ndarray) -> pa.RecordBatch:
    """Sort suffixes and front-code them, one row for each range that they reach."""
    rows, places, around, limits = found
    suffixes = np.ascontiguousarray(around[:, REACH - 1 :])
    order = np.argsort(suffixes.view(f"S{LENGTH}")[:, 0], kind="stable")
    target = np.searchsorted(splits, _starts(around)[order], side="right")
    parts = np.split(order, np.flatnonzero(np.diff(target)) + 1) if len(order) else []
    coded = [encode_run(suffixes[at]) for at in parts]
    columns = {"left": around[:, : REACH - 1], "rows": rows, "places": places, "limits": limits}
    return pa.record_batch(
        {
            "range": pa.array(np.unique(target), pa.int32()),
            "shared": pa.array([shared for shared, _ in coded], pa.binary()),
            "rest": pa.array([rest for _, rest in coded], pa.binary()),
            **{k: pa.array([v[at].tobytes() for at in parts], pa.binary()) for k, v in columns.items()},
        }
    )


def _prints(text: np.ndarray) -> list[np.ndarray]:
    """Two fingerprints of every string of ``LENGTH`` bytes in ``text``."""
    found = []
    for factor in PRINTS:
        powers = np.cumprod(np.full(len(text), np.uint64(factor)), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * powers, dtype=np.uint64)])
        # An odd factor has an inverse, which makes a fingerprint the same wherever its string starts.
        inverse = np.full(len(text) - LENGTH + 1, np.uint64(pow(factor, -1, 1 << 64)))
        mixed = (sums[LENGTH:] - sums[:-LENGTH]) * np.cumprod(inverse, dtype=np.uint64)
        found.append(((mixed ^ mixed >> np.uint64(32)) * np.uint64(GOLDEN)).view(np.int64))
    return found


def _common_strings(
    batches: Iterator[pa.RecordBatch], common: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row keys, starts, both fingerprints) of the strings around anchors with a common core."""
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary())):
            octets, last = np.frombuffer(text.as_py() or b"", np.uint8), -1
            for at, around, _ in contexts(octets):
                at = at[_is_in(_cores(around), common)]
                if not len(at):
                    continue
                low = max(last + 1, at[0] - REACH + 1)
                high = min(at[-1], len(octets) - LENGTH)
                if low > high:
                    continue
                edges = np.zeros(high - low + 2, np.int64)
                np.add.at(edges, np.maximum(at - REACH + 1, low) - low, 1)
                np.add.at(edges, np.minimum(at, high) + 1 - low, -1)
                near = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                first, second = _prints(octets[low : high + LENGTH])
                yield np.full(len(near), row, np.int64), near + low, first[near], second[near]
                last = high


def _common_spans(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(row, start, end) of the repeated stretches around anchors with a common core."""
    cores = texts.sparkSession.sparkContext.broadcast(common)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def summed() -> pa.RecordBatch:
            first, second = (np.concatenate(column) for column in zip(*held))
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
            times = np.diff(np.append(np.flatnonzero(new), len(new)))
            return pa.record_batch({"first": first[new], "second": second[new], "times": times})

        for _, _, first, second in _common_strings(batches, cores.value):
            held.append((first, second))
            size += len(first)
            if size >= BLOCK:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _common_strings(batches, cores.value):
            yield pa.record_batch(dict(zip(("row", "start", "first", "second"), found)))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start = batch["row"].to_numpy(), batch["start"].to_numpy()
            if len(row):
                new = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1)) + 1
                begins, ends = np.append(0, new), np.append(new, len(row)) - 1
                yield pa.record_batch(
                    {"row": row[begins], "start": start[begins], "end": start[ends] + LENGTH}
                )

    repeated = saved(
        texts.mapInArrow(counted, "first bigint, second bigint, times bigint")
        .groupBy("first", "second")
        .agg(F.sum("times").alias("times"))
        .where("times > 1")
        .select("first", "second"),
        "repeated-strings",
    )
    return (
        texts.mapInArrow(located, "row bigint, start bigint, first bigint, second bigint")
        .join(broadcast_if_small(repeated), ["first", "second"])
        .select("row", "start")
        .mapInArrow(joined, "row bigint, start bigint, end bigint")
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, start, end) of stretches made of strings of 200 bytes that also start elsewhere.

    Takes (row, text). Stretches of a row may overlap; together they cover all
    of its repeated bytes.
    """
    table, common, splits = _repeated_cores(texts)
    known = texts.sparkSession.sparkContext.broadcast((table, common))

    def repeatable(found: list[np.ndarray]) -> list[np.ndarray]:
        table, common = known.value
        cores = _cores(found[2])
        bit = cores >> np.uint64(64 - FILTER_BITS)
        octet = table[(bit >> np.uint64(3)).astype(np.int64)]
        keep = octet >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 == 1
        keep &= ~_is_in(cores, common)
        return [column[keep] for column in found]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for found in _anchored(batches):
            held.append(repeatable(found))
            if sum(len(x[0]) for x in held) >= RUN:
                yield _sorted_run([np.concatenate(column) for column in zip(*held)], splits)
                held = []
        if held:
            yield _sorted_run([np.concatenate(column) for column in zip(*held)], splits)

    runs = texts.mapInArrow(
        each,
        "range int, shared binary, rest binary, left binary, rows binary, places binary, limits binary",
    )
    spans = runs.groupBy("range").applyInArrow(_merge_range, "row bigint, start bigint, end bigint")
    return spans.union(_common_spans(texts, common)) if len(common) else spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without each byte that a repeated string covers.

    A string is 200 bytes of UTF-8 within a document that also starts anywhere
    else; the input decides, not what is left. Returns doc_id, n_bytes,
    n_removed, n_spans (unbroken removed stretches), kept_sha256 and kept, the
    remaining bytes. A null text is empty. Rows that repeat another, or its
    doc_id, count as texts of their own.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = (
        repeated_spans(texts.select("row", "text"))
        .distinct()
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, count, kept = [], [], []
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for text, spans in zip(texts, batch["spans"].to_pylist()):
                text, parts, end, pieces = text or b"", [], 0, 0
                for span in spans or []:
                    if span["start"] > end or not pieces:
                        parts.append(text[end : span["start"]])
                        pieces += 1
                    end = max(end, span["end"])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                count.append(pieces)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array([len(t or b"") for t in texts], pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(count, pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return (
        texts.join(saved(spans, "repeated-spans"), "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(each, schema)
    )


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without repeated strings of 200 bytes."""
    return without_repeats(read_table(spark, data_dir, "documents")).drop("kept")
