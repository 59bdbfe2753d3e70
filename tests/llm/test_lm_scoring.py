"""Scores adapted to a text's own repetitions remain probabilities, and reward what repeats."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from payscope.llm import lm_scoring

#: A small made-up model: the chance of each of three words after each of them.
MODEL = np.array([[0.7, 0.2, 0.1], [0.3, 0.3, 0.4], [0.05, 0.05, 0.9]])


def scored(texts):
    codes = np.concatenate([np.array(t, np.int64) for t in texts])
    before = np.concatenate([np.array([0, *t[:-1]], np.int64) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    adapted = lm_scoring.with_repetitions(np.log10(MODEL[before, codes]), before << 32 | codes, text)
    return np.bincount(text, adapted)


def test_probabilities_of_all_possible_texts_add_up_to_one():
    for length in (1, 2, 6):
        assert sum(10 ** scored(list(product(range(3), repeat=length)))) == pytest.approx(1)


def test_repetitions_adapt_the_weight_within_their_own_text():
    text = [0, 1, 2] * 20
    plain = sum(np.log10(MODEL[b, c]) for b, c in zip([0, *text], text))
    alone = scored([text])[0]
    assert alone > 0.7 * plain
    assert scored([[2, 0, 1], text, [0, 0]])[1] == pytest.approx(alone)


def test_no_words():
    none = np.zeros(0, np.int64)
    assert len(lm_scoring.with_repetitions(np.zeros(0), none, none)) == 0


def test_mixing_weights_are_learned_from_every_training_word(spark, monkeypatch):
    # Made-up words; there are more of them than one block holds.
    words = [f"word{i}" for i in range(50_000)]
    rows = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    seen, real = [], lm_scoring.Mixer.fit
    monkeypatch.setattr(lm_scoring.Mixer, "fit", lambda self, *cells: seen.append(cells) or real(self, *cells))
    tables = lm_scoring._spelling_counts(rows)
    mixer = lm_scoring.fitted_mixer(tables, lm_scoring.Spelling, rows, lm_scoring._spelled)
    *_, zeros, ones = seen[0]
    assert zeros.sum() + ones.sum() == 8 * sum(len(w) + 1 for w in words)
    known, other = mixer.log10(lm_scoring.Spelling([b"word777", b"qzx;~!?"]))
    assert known > -6 > other


def test_weights_for_pairs_are_learned_from_every_place(spark, monkeypatch):
    # Made-up texts of two words and an end each, three places in all.
    texts = spark.createDataFrame([("a b",)] * 40_000, "text string").repartition(3)
    seen, real = [], lm_scoring.Mixer.fit
    monkeypatch.setattr(lm_scoring.Mixer, "fit", lambda self, *cells: seen.append(cells) or real(self, *cells))
    lm_scoring.pair_mixer(texts, pa.array(["a", "b"]))
    step, *_, zeros, ones = seen[0]
    assert (zeros + ones)[step == 0].sum() == 3 * 40_000
