"""Fingerprint samples agree as often as exact generalised Jaccard similarity says."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payscope.llm.fingerprints import fingerprints, likeness, with_fingerprints


def similarity(a: str, b: str) -> float:
    a, b = (Counter(x.lower().split()) or Counter([""]) for x in (a, b))
    return (a & b).total() / (a | b).total()


def test_collision_rate_equals_generalised_jaccard():
    draw = random.Random(5)
    pairs = []
    for _ in range(300):
        # Words repeat up to nine times in one text and in the other.
        counts = [(draw.randint(0, 9), draw.randint(0, 9)) for _ in range(draw.randint(1, 30))]
        name = draw.random()
        pairs.append(tuple(" ".join(f"w{i}-{name} " * n for i, n in enumerate(c)) for c in zip(*counts)))
    a, b = (fingerprints(pa.array(side)) for side in zip(*pairs))
    off = (a == b).mean(axis=1) - [similarity(*pair) for pair in pairs]
    assert abs(off.mean()) < 0.01
    assert off.std() < 0.05


def test_odd_texts_and_columns(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    texts = [None, "", " \n", "One", "one ", "ONE one", "É", "é", long, long]
    rows = [(i, t, texts[i - 1], 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, other string, kind int")
    found = with_fingerprints(docs, {"text": "print", "other": "other_print"})
    assert found.columns == ["doc_id", "kind", "print", "other_print"]
    got = {r["doc_id"]: r for r in found.withColumn("near", likeness("print", "other_print")).collect()}
    prints = [got[i]["print"] for i in range(len(texts))]
    assert prints[0] == prints[1] == prints[2] != prints[3]
    assert prints[3] == prints[4] and prints[8] == prints[9]
    assert prints[6] != prints[7]
    assert got[4]["near"] == 1.0 and got[3]["near"] < 0.1 and 0.3 < got[5]["near"] < 0.7
    assert all(got[i]["other_print"] == prints[i - 1] for i in range(len(texts)))


def test_empty_table_and_clash(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert with_fingerprints(docs, {"text": "print"}).count() == 0
    assert fingerprints(pa.array([], pa.string())).shape[0] == 0
    with pytest.raises(ValueError, match="doc_id"):
        with_fingerprints(docs, {"text": "doc_id"})


def test_samples_do_not_depend_on_neighbours():
    texts = [f"a b b c{i}" for i in range(2000)]
    assert (fingerprints(pa.array(texts))[1234] == fingerprints(pa.array([texts[1234]]))[0]).all()
    assert np.unique(fingerprints(pa.array(texts)), axis=0).shape[0] > 1
