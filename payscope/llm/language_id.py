"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds
its letters: each is permuted by its place and they are multiplied. A text's
profile bundles (adds up) the vectors of all its n-grams, and a language's
prototype bundles the profiles of labelled texts. A text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.llm.common import read_table

DIMENSIONS = 1024
GRAM = 3
SEED = 20240
#: Characters whose n-grams are counted together, which bounds the memory of a task.
BLOCK = 1 << 21
#: Up to this many possible values, distinct ones are found by a table instead of a sort.
DENSE = 1 << 23
UNDETERMINED = "und"
#: The code that stands for everything between words in the table of letters.
EDGE = 0


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values, the place of each value among them); values lie below ``limit``."""
    if limit > DENSE:
        return np.unique(values, return_inverse=True)
    found = np.flatnonzero(np.bincount(values, minlength=1))
    place = np.zeros(limit, np.int32)
    place[found] = np.arange(len(found))
    return found, place[values]


class Encoder:
    """Turns texts into profiles. Letter vectors depend on the letter and the seed alone."""

    def __init__(self, dimensions: int = DIMENSIONS, gram: int = GRAM) -> None:
        self.dimensions, self.gram = dimensions, gram
        self.letters: dict[int, np.ndarray] = {}
        self.is_letter: dict[int, bool] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            draw = np.random.default_rng((SEED, code)).integers(0, 2, self.dimensions)
            self.letters[code] = (2 * draw - 1).astype(np.int8)
        return self.letters[code]

    def _symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Each character as an index into the letters that occur; 0 stands for all others."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        found, place = _distinct(codes, 0x110000)
        for code in found.tolist():
            if code not in self.is_letter:
                self.is_letter[code] = chr(code).isalpha()
        keep = np.array([self.is_letter[code] for code in found.tolist()], bool)
        return np.where(keep, np.cumsum(keep), 0)[place], found[keep]

    def bundles(
        self, texts: list[str], groups: np.ndarray | None = None, n_groups: int = 0
    ) -> np.ndarray:
        """One profile a text, of all n-grams with a letter; word edges count as a letter.

        With ``groups``, one profile a group: the sum of its texts' profiles,
        each divided by the text's number of n-grams.
        """
        lowered = [f" {text.lower()} " for text in texts]
        symbols, letters = self._symbols("".join(lowered))
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
        base, n = len(letters) + 1, max(0, len(symbols) - self.gram + 1)
        key, lettered = np.zeros(n, np.int64), np.zeros(n, bool)
        for i in range(self.gram):
            part = symbols[i : i + n]
            key, lettered = key * base + part, lettered | (part > 0)
        used = lettered & (owner[:n] == owner[len(owner) - n :])
        grams, place = _distinct(key[used], base**self.gram)
        owner, rows, share = owner[:n][used], len(texts), None
        if groups is not None:
            share = 1 / np.bincount(owner, minlength=rows)[owner] if len(owner) else None
            owner, rows = groups[owner], n_groups
        if not len(grams):
            return np.zeros((rows, self.dimensions), np.float32)
        vectors = np.ones((len(grams), self.dimensions), np.int8)
        table = np.stack([self._letter(code) for code in [EDGE, *letters.tolist()]])
        rest = grams
        for i in range(self.gram):
            vectors *= np.roll(table, i, axis=1)[rest % base]
            rest = rest // base
        weights = np.bincount(owner * len(grams) + place, share, minlength=rows * len(grams))
        return weights.reshape(rows, len(grams)).astype(np.float32) @ vectors.astype(np.float32)

    def profiles(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Profiles of runs of texts; a text beyond a block is added up in parts."""
        for start, end in runs_of(texts):
            if end - start > 1:
                yield self.bundles([text or "" for text in texts[start:end]])
                continue
            text = texts[start] or ""
            parts = range(0, max(1, len(text)), BLOCK)
            yield sum(self.bundles([text[i : i + BLOCK + self.gram - 1]]) for i in parts)


def runs_of(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of bounded length."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and (chars + len(text or "") > BLOCK or i - start == 512):
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if texts:
        yield start, len(texts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def language_prototypes(labelled: DataFrame) -> dict[str, list[float]]:
    """The prototype of every lang value in ``labelled`` (text, lang), learned from all rows.

    Each text counts alike, however long. One vector for each language and
    task is all that is gathered.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for start, end in runs_of(texts):
                names = sorted(set(langs[start:end]))
                groups = np.array([names.index(lang) for lang in langs[start:end]])
                for lang, found in zip(names, encoder.bundles(texts[start:end], groups, len(names))):
                    sums[lang] = sums.get(lang, 0) + found.astype(np.float64)
        yield pa.record_batch(
            {
                "lang": pa.array([k for k, v in sums.items() for _ in v], pa.string()),
                "at": pa.array([i for v in sums.values() for i in range(len(v))], pa.int32()),
                "total": pa.array([x for v in sums.values() for x in v.tolist()], pa.float64()),
            }
        )

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    totals = rows.mapInArrow(each, "lang string, at int, total double")
    # Rounding before the sum makes the result independent of the order of the tasks.
    exact = F.sum(F.round(F.col("total") * 2**20).cast("bigint"))
    found = totals.groupBy("lang", "at").agg(exact.alias("total")).groupBy("lang").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("at", "total"))), lambda x: x["total"]
        ).alias("vector")
    )
    return {row["lang"]: row["vector"] for row in found.orderBy("lang").collect()}


class Identifier:
    """Finds the closest of some prototypes for each text."""

    def __init__(self, prototypes: dict[str, list[float]]) -> None:
        self.names = sorted(prototypes)
        vectors = [np.zeros((0, DIMENSIONS)), *([prototypes[name]] for name in self.names)]
        self.table = _unit(np.concatenate(vectors))

    def predict(self, encoder: Encoder, texts: list[str | None]) -> tuple[list[str], list[float]]:
        langs: list[str] = []
        scores: list[float] = []
        for found in encoder.profiles(texts):
            if not self.names:
                langs += [UNDETERMINED] * len(found)
                scores += [0.0] * len(found)
                continue
            cosines = _unit(found.astype(np.float64)) @ self.table.T
            for row, known in zip(cosines, found.any(axis=1)):
                at = int(row.argmax())
                langs.append(self.names[at] if known else UNDETERMINED)
                scores.append(min(1.0, max(0.0, float(row[at]))) if known else 0.0)
        return langs, scores


def identify_languages(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with that language's prototype (0 to 1).

    Only the text is used. A null text and one without a letter are ``und`` with
    score 0, as is everything if there are no prototypes. Columns of these
    names in ``docs`` are replaced.
    """
    identifier = Identifier(prototypes)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            langs, scores = identifier.predict(encoder, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    own = docs.drop("lang_pred", "score")
    schema = StructType([*own.schema, *StructType.fromDDL("lang_pred string, score double")])
    return own.mapInArrow(each, schema)


def with_known_language(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """The rows of ``docs`` whose language can be told; all columns stay as they are.

    Without prototypes no language can be ruled out, and every text with a letter stays.
    """
    identifier = Identifier(prototypes)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            texts = batch["text"].to_pylist()
            if identifier.names:
                known = [lang != UNDETERMINED for lang in identifier.predict(encoder, texts)[0]]
            else:
                known = [any(map(str.isalpha, text or "")) for text in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(each, docs.schema)


def in_fold(fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to a fold, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from those outside fold 0."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language_prototypes(docs.where(~in_fold(0)))
    return identify_languages(
        docs.select("doc_id", in_fold(0).alias("held_out"), "text"), prototypes
    ).drop("text")
