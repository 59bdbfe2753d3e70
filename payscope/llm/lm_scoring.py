"""Language-model scores of documents by logistic context mixing.

The model writes a text as bits. A frequent word is written as its place in the
list of frequent words, given the word before it. Any other word is announced as
such and then spelled. For each bit, several predictors look up how often a one
followed in their own hashed context. Their predictions are mixed by weights that
a gate selects by how much the predictors have seen, and an adaptive map corrects
what the mix gets wrong. Both are learned from every word of all training texts. While a text is scored, it also sets the weight of its
own repetitions: the more often it has repeated itself so far, the more a further
repetition is expected. Rare words seen in training are also remembered whole:
the share of words that are new decides how much of the probability is left for
spelling. The result is a probability for every text, and so its bits per byte.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import read_table, saved
from payscope.llm.language_id import in_fold

#: The predictors: how many letters each one sees, and the bits of its table's index.
ORDERS = {1: 16, 2: 19, 3: 20, 4: 20}
#: Bytes of words whose bits are worked on at once.
BLOCK = 1 << 16
#: Entries of a table that are added up together across tasks; every table's size is a multiple.
PART = 1 << 17
#: Bytes of texts whose words are looked up at once; a longer text is taken alone.
TEXT_BYTES = 2 << 20
#: The most frequent words, which every task keeps at hand; no longer than this many bytes.
COMMON_WORDS, COMMON_BYTES = 1 << 18, 64
#: Places in the list of frequent words that stand for the end of a text and for any other word.
END_CODE, OTHER_CODE, FIRST_CODE = 1, 2, 3
#: How many repetitions a text must show before they count as much as the model's own expectation.
REPEATS_PRIOR = 1.0
#: Stands for the end of a text among the words; no word can contain it.
END = "\n"
CONFIDENCE, BUCKETS, LIMIT = 4, 33, 8.0
#: Steps that fit the mixing weights, and how strongly each bit holds these to equal shares:
#: without that, they would follow the rounding of the predictions.
FIT_STEPS, FIT_PRIOR = 40, 0.03
PARTS = "part bigint, counts binary"


def _blocks(words: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, word in enumerate(words):
        if size and size + len(word) > BLOCK:
            yield start, i
            start, size = i, 0
        size += len(word) + 1
    if words:
        yield start, len(words)


class Spelling:
    """The bits of some words: each word's bytes, then a space. The end is an empty word."""

    SIZES = tuple(ORDERS.values())
    STEPS = 8
    LEVELS = 12

    def __init__(self, words: list[bytes]) -> None:
        flat = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.uint64)
        lengths = np.array([len(w) + 1 for w in words], np.int64)
        begins = np.cumsum(lengths) - lengths
        self.items = len(words)
        self.word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(flat)) - begins[self.word]
        self.contexts, context = {}, np.zeros(len(flat), np.uint64)
        for back in range(1, max(ORDERS) + 1):
            before = np.where(place >= back, np.roll(flat, back), np.uint64(0))
            context = context << np.uint64(8) | before
            if back in ORDERS:
                self.contexts[back] = context
        self.bytes = flat

    def slots(self, bit: int) -> list[np.ndarray]:
        """Each predictor's table index for bit number ``bit`` of every byte, from the top."""
        node = self.bytes >> np.uint64(8 - bit) | np.uint64(1 << bit)
        found = []
        for order, size in ORDERS.items():
            key = (self.contexts[order] << np.uint64(8) | node) + np.uint64(order)
            key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((key >> np.uint64(64 - size)).astype(np.int64))
        return found

    def step(self, bit: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """(the word that each bit belongs to, each predictor's index, the bits)."""
        ones = (self.bytes >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
        return self.word, self.slots(bit), ones


class Pairs:
    """The bits of frequent words' places in their list, each after the place of the word before.

    A place is written as its number of binary digits, then the digits after the
    first. One predictor sees only the bits so far, the other the word before too.
    """

    SIZES = (20, 22)
    LEVELS = 32
    LENGTH_BITS = 5
    STEPS = LENGTH_BITS + COMMON_WORDS.bit_length()

    def __init__(self, before: np.ndarray, codes: np.ndarray) -> None:
        self.items = len(codes)
        self.before, self.codes = before.astype(np.uint64), codes.astype(np.int64)
        self.digits = np.frexp(self.codes)[1].astype(np.int64) - 1

    def step(self, bit: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """(the pair that each bit belongs to, each predictor's index, the bits)."""
        left = self.LENGTH_BITS - bit
        if left > 0:
            owner = np.arange(self.items)
            node = (1 << self.SIZES[0] - 1 | 1 << bit) + (self.digits >> left)
            ones = self.digits >> left - 1 & 1
        else:
            owner = np.flatnonzero(self.digits > -left)
            digits, codes = self.digits[owner], self.codes[owner]
            node = (1 << digits) + (codes >> digits + left)
            ones = codes >> digits + left - 1 & 1
        key = self.before[owner] << np.uint64(32) | node.astype(np.uint64)
        key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        key = (key ^ key >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        return owner, [node, (key >> np.uint64(64 - self.SIZES[1])).astype(np.int64)], ones


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _seen(total: np.ndarray) -> np.ndarray:
    """How much a predictor has seen, in steps: nothing, little, some, plenty."""
    return np.digitize(total, (1, 4, 32))


def _predict(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return _stretch((ones + 0.2) / (zeros + ones + 0.4)).astype(np.float32)


class Evidence:
    """Counts how the predictions of all training bits went together with the bits themselves.

    The tables hold these bits already, so each bit is taken out of its own
    predictions. These are rounded to a few levels, so that the counts of any
    number of texts fit a table of fixed size: what the weights are learned from.
    """

    def __init__(self, tables: list[np.ndarray], kind: type[Spelling | Pairs]) -> None:
        self.levels, self.steps = kind.LEVELS, kind.STEPS
        self.codes, self.values = [], []
        for table in tables:
            codes, weighed, weight = np.zeros(table.shape, np.uint8), np.zeros(self.levels), np.zeros(self.levels)
            for bit in (0, 1):
                zeros, ones = np.maximum(0, table - np.eye(2, dtype=np.int64)[bit]).T
                found, times = _predict(zeros, ones), table[:, bit]
                scaled = (np.clip(found, -LIMIT, LIMIT) + LIMIT) * ((self.levels - 1) / (2 * LIMIT))
                level = np.rint(scaled).astype(np.uint8)
                weighed += np.bincount(level, found * times, self.levels)
                weight += np.bincount(level, times, self.levels)
                codes[:, bit] = level * CONFIDENCE + _seen(zeros + ones)
            self.codes.append(codes.ravel())
            self.values.append(weighed / np.maximum(weight, 1))
        #: The table's size is 2 << size.
        self.size = (self.steps * self.levels ** len(tables) * CONFIDENCE**2 - 1).bit_length()

    def add(self, counts: np.ndarray, items: Spelling | Pairs, times: np.ndarray | None = None) -> None:
        """Count the bits of ``items``, each occurring ``times``."""
        for bit in range(self.steps):
            owner, slots, ones = items.step(bit)
            codes = [own[at * 2 + ones].astype(np.int64) for own, at in zip(self.codes, slots)]
            cell = np.full(len(owner), bit)
            for code in codes:
                cell = cell * self.levels + code // CONFIDENCE
            for code in codes[:-3:-1]:
                cell = cell * CONFIDENCE + code % CONFIDENCE
            np.add.at(counts, cell * 2 + ones, np.uint32(1) if times is None else times[owner])

    def cells(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """(step, confidence, predictions, zeros, ones) of every combination that occurs."""
        used = np.flatnonzero(counts.any(axis=1))
        rest, seen = np.divmod(used, CONFIDENCE**2)
        x = np.empty((len(used), len(self.values)))
        for i in reversed(range(len(self.values))):
            rest, level = np.divmod(rest, self.levels)
            x[:, i] = self.values[i][level]
        return rest, seen, x, *counts[used].T.astype(float)


class Mixer:
    """Mixes the predictors' tables, each a row of zeros and ones counted for every slot."""

    def __init__(self, tables: list[np.ndarray], steps: int) -> None:
        self.steps = steps
        self.stretched = [_predict(t[:, 0], t[:, 1]) for t in tables]
        self.seen = [_seen(t.sum(axis=1)).astype(np.uint8) for t in tables]
        self.weights = np.full((CONFIDENCE**2 * steps, len(tables)), 1.2 / len(tables))
        self.map = np.tile(_squash(np.linspace(-LIMIT, LIMIT, BUCKETS)), (CONFIDENCE**2, 1))

    def fit(
        self, step: np.ndarray, seen: np.ndarray, x: np.ndarray, zeros: np.ndarray, ones: np.ndarray
    ) -> None:
        """Learn weights by logistic regression, then the map, from ``Evidence.cells``.

        Newton's method, at each gate by itself; a step that makes it worse is taken back and shortened.
        """
        if not len(step):
            return
        gate, total, start = seen * self.steps + step, zeros + ones, self.weights
        inputs, gates = range(x.shape[1]), len(start)
        rate, best, tried = np.ones(gates), np.full(gates, np.inf), start
        prior = 1 + FIT_PRIOR * np.bincount(gate, total, gates)
        for _ in range(FIT_STEPS):
            one = np.clip(_squash((tried[gate] * x).sum(axis=1)), 1e-12, 1 - 1e-12)
            loss = -np.bincount(gate, ones * np.log(one) + zeros * np.log1p(-one), gates)
            loss += prior / 2 * ((tried - start) ** 2).sum(axis=1)
            better = loss <= best
            if better.any():
                error, spread = ones - total * one, total * one * (1 - one)
                slope = np.stack([np.bincount(gate, error * x[:, i], gates) for i in inputs], axis=1)
                slope -= prior[:, None] * (tried - start)
                curve = [np.bincount(gate, spread * x[:, i] * x[:, j], gates) for i in inputs for j in inputs]
                curve = np.stack(curve, axis=1).reshape(gates, len(inputs), -1) + prior[:, None, None] * np.eye(len(inputs))
                found = np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
                move = np.where(better[:, None], found, move) if np.isfinite(best).any() else found
            self.weights = np.where(better[:, None], tried, self.weights)
            best, rate = np.minimum(best, loss), np.where(better, np.minimum(1, 2 * rate), rate / 4)
            tried = self.weights + rate[:, None] * move
        at = seen * BUCKETS + self._bucket((self.weights[gate] * x).sum(axis=1))
        hits, tries = (np.bincount(at, n, self.map.size).reshape(self.map.shape) for n in (ones, total))
        self.map = (hits + 20 * self.map) / (tries + 20)

    @staticmethod
    def _bucket(mix: np.ndarray) -> np.ndarray:
        scaled = (np.clip(mix, -LIMIT, LIMIT) + LIMIT) * ((BUCKETS - 1) / (2 * LIMIT))
        return np.rint(scaled).astype(np.int64)

    def log10(self, items: Spelling | Pairs) -> np.ndarray:
        """The log10 probability of each item."""
        out = np.zeros(items.items)
        for bit in range(self.steps):
            owner, slots, ones = items.step(bit)
            level = self.seen[-1][slots[-1]].astype(np.int64) * CONFIDENCE + self.seen[-2][slots[-2]]
            weights = self.weights[level * self.steps + bit]
            mix = sum(weights[:, i] * s[at] for i, (s, at) in enumerate(zip(self.stretched, slots)))
            one = (_squash(mix) + self.map[level, self._bucket(mix)]) / 2
            out += np.bincount(owner, np.log10(np.where(ones == 1, one, 1 - one)), minlength=len(out))
        return out


def _as_bytes(words: pa.Array) -> list[bytes]:
    return [b"" if w == END.encode() else w for w in words.cast(pa.binary()).to_pylist()]


def _texts_as_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """(all words of all texts in a row, the text that each belongs to), without the ends."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    flat = words.flatten()
    whole = pc.not_equal(flat, "")  # white space at a text's edges leaves empty strings
    return pc.dictionary_encode(flat.filter(whole)), owner[whole.to_numpy(zero_copy_only=False)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of at most ``TEXT_BYTES`` of text, or one row.

    What a slice took is given back before the next one, as the process is kept for later tasks.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        start = size = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, size + TEXT_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start, size = stop, ends[stop - 1]


def with_repetitions(score: np.ndarray, pairs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The log10 probabilities of all words, adapted to what each text has repeated so far.

    Where the word before has occurred in the text already, the text first says
    whether the same word follows as last time. The model's own odds of that are
    multiplied by the repetitions seen up to here over those expected, a weight
    that changes with every word. Probabilities of all possible words still add up to one.
    """
    before, code = pairs >> 32, pairs & (1 << 32) - 1
    order = np.lexsort((before, text))
    same = (np.diff(before[order]) == 0) & (np.diff(text[order]) == 0)
    last = np.full(len(pairs), -1)
    last[order[1:][same]] = order[:-1][same]
    at = np.flatnonzero(last >= 0)
    last, begin = last[at], np.searchsorted(text[at], text[at])

    def so_far(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values) - values
        return total - total[begin]

    expected = np.clip(10 ** score[last], 1e-12, 1 - 1e-9)
    again = code[at] == code[last]
    weight = (so_far(again.astype(float)) + REPEATS_PRIOR) / (so_far(expected) + REPEATS_PRIOR)
    odds = expected / (1 - expected) * weight
    adapted = score.copy()
    adapted[at] = np.where(again, np.log10(odds), score[at] - np.log10(1 - expected)) - np.log10(1 + odds)
    return adapted


def word_counts(docs: DataFrame, is_training: Column) -> DataFrame:
    """(word, train): how often each word of all texts, and the end, occurs in training texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            coded, owner = _texts_as_words(batch["text"])
            train = np.array(batch["train"].to_pylist(), bool)
            at, size = coded.indices.to_numpy(), len(coded.dictionary)
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([coded.dictionary, pa.array([END])]),
                    "train": np.append(np.bincount(at[train[owner]], minlength=size), train.sum()),
                }
            )

    return (
        docs.select("text", F.coalesce(is_training, F.lit(False)).alias("train"))
        .mapInArrow(each, "word string, train bigint")
        .groupBy("word")
        .agg(F.sum("train").alias("train"))
    )


def _count_bits(tables: list[np.ndarray], items: Spelling | Pairs, times: np.ndarray | None = None) -> None:
    """Add the bits of ``items``, each occurring ``times``, to every predictor's table."""
    for bit in range(items.STEPS):
        owner, slots, ones = items.step(bit)
        for table, at in zip(tables, slots):
            np.add.at(table, at * 2 + ones, np.uint32(1) if times is None else times[owner])


def _compressed(counts: np.ndarray) -> bytes:
    """A part of a table; most counts are small, so equal bytes of all numbers are kept together."""
    planes = counts.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _expanded(part: bytes) -> np.ndarray:
    planes = pa.decompress(part, decompressed_size=4 * PART, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _in_parts(tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The used parts of a task's tables, one at a time."""
    start = 0
    for table in tables:
        for own in np.split(table.astype("<u4", copy=False), range(PART, len(table), PART)):
            if own.any():
                yield pa.record_batch(
                    {"part": pa.array([start], pa.int64()), "counts": pa.array([_compressed(own)], pa.binary())}
                )
            start += len(own)


def _added_up(parts: DataFrame, sizes: Sequence[int]) -> list[np.ndarray]:
    """The tables of all tasks together: zeros and ones after every context."""

    def add(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(PART, np.uint64), None
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                total += _expanded(counts.as_py())
        summed = _compressed(np.minimum(total, (1 << 32) - 1).astype("<u4"))
        yield pa.record_batch({"part": pa.array([part.as_py()]), "counts": pa.array([summed], pa.binary())})

    flat = np.zeros(sum(2 << size for size in sizes), np.int64)
    for row in parts.groupBy("part").applyInArrow(add, PARTS).toLocalIterator():
        flat[row["part"] : row["part"] + PART] = _expanded(row["counts"])
    ends = np.cumsum([2 << size for size in sizes])
    return [table.reshape(-1, 2) for table in np.split(flat, ends[:-1])]


def fitted_mixer(
    tables: list[np.ndarray],
    kind: type[Spelling | Pairs],
    rows: DataFrame,
    groups: Callable[[pa.RecordBatch], Iterator[tuple[Spelling | Pairs, np.ndarray | None]]],
) -> Mixer:
    """A mixer of ``tables`` whose weights are learned from all ``rows``.

    ``groups`` makes the items of a batch of rows, and how often each occurs.
    """
    evidence = Evidence(tables, kind)
    shared = rows.sparkSession.sparkContext.broadcast(evidence)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << shared.value.size, np.uint32)
        for batch in batches:
            for items, times in groups(batch):
                shared.value.add(counts, items, times)
        yield from _in_parts([counts])

    (counts,) = _added_up(rows.mapInArrow(each, PARTS), [evidence.size])
    mixer = Mixer(tables, kind.STEPS)
    mixer.fit(*evidence.cells(counts))
    return mixer


def _spelled(batch: pa.RecordBatch) -> Iterator[tuple[Spelling, None]]:
    own = _as_bytes(batch["word"])
    for start, end in _blocks(own):
        yield Spelling(own[start:end]), None


def _spelling_counts(words: DataFrame) -> list[np.ndarray]:
    """The tables of the spelling predictors, from distinct words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(2 << size, np.uint32) for size in Spelling.SIZES]
        for batch in batches:
            for items, _ in _spelled(batch):
                _count_bits(tables, items)
        yield from _in_parts(tables)

    return _added_up(words.select("word").mapInArrow(each, PARTS), Spelling.SIZES)


def _pairs(places: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(the place before and the place of every word and end as one number, the text of each)."""
    ends = np.searchsorted(owner, np.arange(texts), side="right")
    codes = np.insert(np.where(places < 0, OTHER_CODE, places + FIRST_CODE), ends, END_CODE)
    before = np.concatenate([[END_CODE], codes[:-1]])
    return before << 32 | codes, np.insert(owner, ends, np.arange(texts))


def _unpacked(pairs: np.ndarray) -> Pairs:
    return Pairs(pairs >> 32, pairs & (1 << 32) - 1)


def _places(coded: pa.DictionaryArray, frequent: pa.Array) -> np.ndarray:
    """Each word's place in the list of frequent words, or -1."""
    place = pc.fill_null(pc.index_in(coded.dictionary, value_set=frequent), -1).to_numpy()
    return place[coded.indices.to_numpy()].astype(np.int64) if len(coded) else np.zeros(0, np.int64)


def _packed(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending pairs and how often each occurs, compressed."""
    numbers = np.concatenate([np.diff(pairs, prepend=0), times]).astype("<i8")
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _counted_pairs(batch: pa.RecordBatch) -> Iterator[tuple[Pairs, np.ndarray]]:
    """What ``_packed`` made; the part is the number of pairs, negated."""
    for part, packed in zip(batch["part"].to_pylist(), batch["counts"]):
        planes = pa.decompress(packed.as_buffer(), decompressed_size=-16 * part, codec="zstd", asbytes=True)
        steps, times = np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(2, -1)
        pairs = np.cumsum(steps)
        for start in range(0, len(pairs), BLOCK):
            own = slice(start, start + BLOCK)
            yield _unpacked(pairs[own]), times[own].astype(np.uint32)


def pair_mixer(texts: DataFrame, frequent: pa.Array) -> Mixer:
    """A mixer that predicts words from the word before, learned from all ``texts``."""
    words = texts.sparkSession.sparkContext.broadcast(frequent)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(2 << size, np.uint32) for size in Pairs.SIZES]
        for batch in _slices(batches):
            coded, owner = _texts_as_words(batch["text"])
            pairs, _ = _pairs(_places(coded, words.value), owner, batch.num_rows)
            distinct, times = np.unique(pairs, return_counts=True)
            for start in range(0, len(distinct), BLOCK):
                own = slice(start, start + BLOCK)
                _count_bits(tables, _unpacked(distinct[own]), times[own].astype(np.uint32))
            packed = pa.array([_packed(distinct, times)], pa.binary())
            yield pa.record_batch({"part": pa.array([-len(distinct)], pa.int64()), "counts": packed})
        yield from _in_parts(tables)

    found = saved(texts.select("text").mapInArrow(each, PARTS), "pair-counts")
    tables = _added_up(found.where("part >= 0"), Pairs.SIZES)
    return fitted_mixer(tables, Pairs, found.where("part < 0"), _counted_pairs)


def word_scores(counts: DataFrame) -> tuple[DataFrame, int]:
    """((word, train, base, score) for every word counted, all training tokens).

    base is the smoothed log10 frequency, score the model's log10 probability.
    """
    learned = counts.where("train > 0")
    row = learned.agg(
        F.sum("train").alias("n"), F.count("*").alias("v"), F.count_if(F.col("train") == 1).alias("once")
    ).first()
    tokens, distinct = row["n"] or 0, row["v"]
    mixer = fitted_mixer(_spelling_counts(learned), Spelling, learned.select("word"), _spelled)
    new = (row["once"] + 0.5) / (tokens + 1)
    model = counts.sparkSession.sparkContext.broadcast(mixer)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch["train"].to_numpy().astype(np.float64)
            own = _as_bytes(batch["word"])
            parts = [model.value.log10(Spelling(own[start:end])) for start, end in _blocks(own)]
            spelled = np.concatenate([np.zeros(0), *parts]) + math.log10(new)
            with np.errstate(divide="ignore"):
                whole = np.log10(train * ((1 - new) / max(tokens, 1)))
            score = np.logaddexp(spelled * math.log(10), whole * math.log(10)) / math.log(10)
            base = np.log10((train + 0.5) / (tokens + 0.5 * (distinct + 1)))
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "train": batch["train"],
                    "base": pa.array(base),
                    "score": pa.array(score),
                }
            )

    schema = "word string, train bigint, base double, score double"
    return counts.mapInArrow(each, schema), tokens


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of its training rows.

    Returns doc_id, n_tokens (words and the end), n_known (those that occur in
    training), train_tokens, base_score, score and bits_per_byte. Scores are
    log10 probabilities of the whole text; a null text is empty and has its end
    alone. Words are lower-cased and divided by ASCII white space.

    Tasks look up frequent words in a table of bounded size. The rest go to the
    table of all words by a join. Words that training holds once are among the
    rest, so that the model learns how often a new word comes.
    """
    counts = saved(word_counts(docs, is_training), "word-counts")
    scored, tokens = word_scores(counts)
    words = saved(scored, "word-scores")
    common = (
        words.where((F.octet_length("word") <= COMMON_BYTES) & (F.col("word") != END) & (F.col("train") > 1))
        .orderBy(F.desc("train"), "word")
        .select("word", "base", "score")
        .limit(COMMON_WORDS)
    ).toArrow()
    end = words.where(F.col("word") == END).first()
    frequent = common["word"].combine_chunks()
    mixer = pair_mixer(docs.where(is_training), frequent)
    left = 1 - sum(10 ** common["score"].to_numpy()) - (10 ** end["score"] if end else 0)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, common["base"].to_numpy(), mixer))
    end_known, end_base = (float(end["train"] > 0), end["base"]) if end else (0.0, 0.0)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, base, mixer = shared.value
        for batch in _slices(batches):
            coded, owner = _texts_as_words(batch["text"])
            size, n = max(1, len(coded.dictionary)), batch.num_rows
            code, found = coded.indices.to_numpy(), _places(coded, frequent)
            near = found >= 0
            pairs, text = _pairs(found, owner, n)
            distinct, which = np.unique(pairs, return_inverse=True)
            parts = [mixer.log10(_unpacked(distinct[i : i + BLOCK])) for i in range(0, len(distinct), BLOCK)]
            score = with_repetitions(np.concatenate([np.zeros(0), *parts])[which], pairs, text)
            rare, times = np.unique(owner[~near] * size + code[~near], return_counts=True)
            offsets = np.searchsorted(rare // size, np.arange(n + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays(
                [coded.dictionary.take(pa.array(rare % size)), pa.array(times)], ["word", "times"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                    "n_tokens": pa.array(np.bincount(owner, minlength=n) + 1),
                    "known": pa.array(np.bincount(owner[near], minlength=n) + end_known),
                    "base": pa.array(np.bincount(owner[near], base[found[near]], minlength=n) + end_base),
                    "score": pa.array(np.bincount(text, score, minlength=n)),
                    "rest": pa.ListArray.from_arrays(pa.array(offsets), rest),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_bytes bigint, n_tokens bigint, known double, base double, score double, "
        "rest array<struct<word: string, times: bigint>>"
    )
    texts = saved(
        docs.select("doc_id", "text")
        .mapInArrow(each, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    rare = words.select(
        "word",
        (F.col("train") > 0).cast("int").alias("known"),
        "base",
        (F.col("score") - math.log10(max(left, 1e-9))).alias("score"),
    )
    rest = (
        texts.select("row", F.inline("rest"))
        .join(rare, "word")
        .groupBy("row")
        .agg(*(F.sum(F.col("times") * F.col(c)).alias(f"rest_{c}") for c in ("known", "base", "score")))
    )
    total = {c: F.col(c) + F.coalesce(f"rest_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return texts.drop("rest").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        total["known"].cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        total["base"].alias("base_score"),
        total["score"].alias("score"),
        (-total["score"] * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of those outside fold 1."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~in_fold(1))
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])
