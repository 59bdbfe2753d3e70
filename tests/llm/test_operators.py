"""Each text operator against a brute-force version, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payscope.llm import (
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    sharding,
    simhash_dedup,
    substring_dedup,
    token_files,
    vector_search,
)
from payscope.llm.common import connected_components, range_index, saved

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, text_key double"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "bel", "")]


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def rows():
    """Made-up documents: copies, near copies, shared passages, and empty, null or very long texts."""
    draw = random.Random(5)
    passage, base = sentence(draw, 60), sentence(draw, 400)
    texts = [sentence(draw, draw.randrange(1, 300)) for _ in range(40)]
    texts += [f"{sentence(draw, n)} {passage} {sentence(draw, n)}" for n in (1, 9, 30)]
    texts += [base, base, base.replace("kan", "kas", 1), f"{base} end", "É" + base]
    texts += ["", None, " \n", "?!", "a", "ab\x00" * 150, "x" * 500, "x" * 450, sentence(draw, 20_000)]
    return [
        (i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 11 == 0 else f"s{i % 4}", i, 0.5)
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    kept = spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()
    yield kept
    kept.unpersist(blocking=True)


def brute_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            near = min(label[j] for j, b in prints.items() if (a ^ b).bit_count() <= bits)
            if near < label[i]:
                label[i], changed = near, True
    return label


def test_fingerprints_within_the_distance_are_linked(spark):
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    values = [draw.getrandbits(64) for _ in range(60)] + [0, 0, (1 << 64) - 1]
    for _ in range(150):  # a dense group, and chains that leave it
        values.append(centre)
        for bit in draw.sample(range(64), draw.randrange(1, 6)):
            values[-1] ^= 1 << bit
    prints = {i: v for i, v in enumerate(values)}
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    frame = spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint")
    found = frame.join(simhash_dedup.linked_components(frame, 3), "fingerprint").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(prints, 3)


def test_values_around_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = []

    def kept(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, label)

    monkeypatch.setattr(simhash_dedup, "saved", kept)
    members = spark.createDataFrame([(1, 5), (2, 7), (3, 5 << 40)], "group bigint, fingerprint bigint")
    links = simhash_dedup._segment_links(members, 3)
    plans.append(links._jdf.queryExecution().executedPlan().toString())
    assert not any("Broadcast" in plan for plan in plans)
    assert [tuple(row) for row in links.collect()] == [(1, 2)]


def test_near_duplicates_keep_one_of_each_group(docs):
    found = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    assert {i: r["component_id"] for i, r in found.items()} == brute_components(prints, 3)
    kept = simhash_dedup.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})


def test_different_texts_with_one_id_or_none_are_kept(spark):
    """Made-up texts, two with the same id, two without one, and a near copy of each kind."""
    draw = random.Random(6)
    a, b, c, d = (sentence(draw, 300) for _ in range(4))
    given = [(1, a), (1, b), (2, b), (None, c), (None, d), (None, c), (3, d), (1, a)]
    kept = simhash_dedup.without_near_duplicates(spark.createDataFrame(given, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (1, b), (None, c), (3, d)])


def test_components_of_long_chains(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in order}, 900: 900, 901: 900}


def test_range_index_counts_splits_at_or_below(spark):
    splits = [-5, 0, 3, 8]
    got = spark.range(-7, 12).select("id", range_index(F.col("id"), splits).alias("at")).collect()
    assert all(r["at"] == sum(s <= r["id"] for s in splits) for r in got)


def test_contamination_equals_brute_force(spark, docs):
    texts = {r[0]: r[1] or "" for r in rows()}
    own = texts[41].split()
    items = [(1, " ".join(own[12:40]).upper()), (2, " ".join(own[30:36])), (3, ""), (4, None), (5, "nothing of it"), (10, " ".join(own[12:24]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    lower = str.maketrans(decontamination.UPPER, decontamination.UPPER.lower())
    split = lambda t: re.findall(decontamination.WORD, (t or "").translate(lower))
    for r in decontamination.contamination_report(docs, benchmark).collect():
        words, hit, hits = split(texts[r["doc_id"]]), set(), set()
        for item, text in items:
            wanted = split(text)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    hits.add(str(item))
        digest = hashlib.sha256(",".join(sorted(hits)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(words), len(hit), len(hits), digest, bool(hit))


def test_repeated_strings_equal_brute_force(docs):
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in substring_dedup.without_repeats(docs).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(text), gone.sum(), spans, kept)


def test_common_passages_are_removed_without_filling_a_range(spark, monkeypatch):
    """Made-up texts: a passage in most of them, whole copies, and suffixes that start alike."""
    monkeypatch.setattr(substring_dedup, "COMMON", 20)
    monkeypatch.setattr(substring_dedup, "RANGE", 100)
    merged = substring_dedup._merge_range

    def bounded(table):
        assert sum(len(run["shared"]) for run in table.to_pylist()) <= 400
        return merged(table)

    monkeypatch.setattr(substring_dedup, "_merge_range", bounded)
    draw = random.Random(8)
    passage, copied = sentence(draw, 120), sentence(draw, 150)
    texts = [f"{sentence(draw, draw.randrange(60))} {passage} {sentence(draw, 40)}" for _ in range(90)]
    texts += [copied] * 60 + [f"{copied[:300]}{i}{copied[300:]}" for i in range(30)]
    for _ in range(150):
        texts += [f"{sentence(draw, 3)} {passage[:12]}{sentence(draw, 60)}"] * 2
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for r in substring_dedup.without_repeats(frame).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(r["kept"]).decode() == "".join(c for c, g in zip(text, gone) if not g)


def test_merging_runs_gives_the_order_and_shared_lengths():
    draw = np.random.default_rng(2)
    suffixes = draw.integers(97, 99, (400, 200)).astype(np.uint8)
    suffixes[::3] = suffixes[0]
    runs = [np.sort(part.view("S200")[:, 0]).view(np.uint8).reshape(-1, 200) for part in np.array_split(suffixes, 5)]
    merged = list(substring_dedup.merge_runs([substring_dedup.decode_run(*substring_dedup.encode_run(r)) for r in runs]))
    heads, order = [iter(r) for r in runs], []
    for run, _ in merged:
        order.append(next(heads[run]).tobytes())
    assert order == sorted(s.tobytes() for s in suffixes)
    assert [s for _, s in merged[1:]] == [len(os.path.commonprefix(p)) for p in zip(order, order[1:])]


def test_repeats_are_read_from_what_neighbours_share():
    """Made-up text around anchors, much of it alike on one side or both."""
    draw = np.random.default_rng(4)
    reach, length = substring_dedup.REACH, substring_dedup.LENGTH
    around = np.full((120, substring_dedup.WIDTH), 97, np.uint8)
    for row in around:
        row[draw.integers(0, reach - 1, draw.integers(0, 3))] = 98
        row[draw.integers(reach, len(row), draw.integers(0, 3))] = 98
    around = around[np.argsort(np.ascontiguousarray(around[:, reach - 1 :]).view(f"S{length}")[:, 0])]
    suffixes = [row[reach - 1 :].tobytes() for row in around]
    shared = [0, *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    limits = np.sort(draw.integers(0, reach, (len(around), 2)), axis=1)
    strings = [
        {k: row[reach - 1 - k :][:length].tobytes() for k in range(low, high + 1)}
        for row, (low, high) in zip(around, limits)
    ]
    seen = Counter((k, string) for own in strings for k, string in own.items())
    wanted = [[k in own and seen[k, own[k]] > 1 for k in range(reach)] for own in strings]
    found = substring_dedup.repeated_strings(np.array(shared), around[:, : reach - 1], limits)
    assert found.tolist() == wanted and found.any()


def test_no_repeat_is_found_without_the_merge(monkeypatch):
    """With runs put one after another instead of merged, nothing is known to be shared."""
    chained = lambda runs: ((i, 0) for i, run in enumerate(runs) for _ in run)
    monkeypatch.setattr(substring_dedup, "merge_runs", chained)
    text = np.frombuffer(sentence(random.Random(9), 100).encode(), np.uint8)
    [(at, around, limits)] = substring_dedup.contexts(text)
    uncut = np.zeros(0, f"S{substring_dedup.CORE}")
    runs = [substring_dedup._sorted_run([np.full(len(at), i), at, around, limits], uncut) for i in (1, 2)]
    table = pa.Table.from_batches(runs)
    assert substring_dedup._merge_range(table).num_rows == 0
    monkeypatch.undo()
    assert substring_dedup._merge_range(table).num_rows > 0


def test_shards_are_balanced_and_slots_have_no_gaps(docs):
    found = sharding.shard_plan(docs, shards=4).toPandas()
    largest = found["size"].max()
    sizes = found.groupby("shard")["size"].sum()
    assert abs(sizes - sizes.mean()).max() <= largest
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert dict(zip(found.doc_id, found.text_crc32)) == {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows()}


def test_mix_meets_targets_and_writes_what_it_plans(docs):
    repeated = docs.union(docs.where("doc_id between 3 and 12")).union(docs.where("doc_id = 5"))
    plan = mixing.mixing_plan(repeated).toPandas()
    assert len(plan) == repeated.count()
    assert (plan.taken % plan["size"].clip(1) == 0).all()
    assert (plan.taken <= 3 * plan["size"]).all()
    by_source = plan.groupby(["source_size", "target"])
    assert (abs(by_source.taken.sum() - by_source.target.max()) <= by_source["size"].max() / 2 + 1).all()
    mix = mixing.mixed(repeated)
    assert mix.columns == docs.columns
    words, texts = Counter(), {r[0]: r[1] for r in rows()}
    for r in mix.collect():
        assert r["text"] == texts[r["doc_id"]]
        words[r["doc_id"]] += len(re.findall(mixing.WORD, r["text"]))
    assert words == Counter({i: int(t) for i, t in plan.groupby("doc_id").taken.sum().items() if t})


def test_documents_come_when_their_source_is_due(docs):
    plan = mixing.mixing_plan(docs).toPandas().dropna(subset="first_position")
    first = plan.set_index("doc_id").first_position.to_dict()
    seen = list(dict.fromkeys(r["doc_id"] for r in mixing.mixed(docs).collect()))
    assert [first[i] for i in seen] == sorted(first.values())


def test_first_places_are_those_of_the_mix(docs):
    mix = [row["doc_id"] for row in mixing.mixed(docs).collect()]
    places = {row["doc_id"]: row["first_place"] for row in mixing.mixing_order(docs).collect()}
    assert len(places) == docs.count()
    assert places == {i: mix.index(i) + 1 if i in mix else None for i in places}


def test_targets_share_the_excess_of_limited_sources(spark):
    sizes = {"a": 1, "b": 1000, "c": 10, "d": 5000, None: 40}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
    weights, want, left = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, {}, sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in want)
        over = [s for s, w in weights.items() if s not in want and level * w > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            want[s] = 3 * sizes[s]
            left -= want[s]
    want |= {s: level * w for s, w in weights.items() if s not in want}
    assert got == pytest.approx(want)


def test_languages_of_held_out_documents(spark):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = language_id.in_fold(0)
    prototypes = language_id.language_prototypes(source.where(~held))
    found = language_id.identify_languages(source.where(held), prototypes)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(docs):
    prototypes = language_id.language_prototypes(docs)
    found = language_id.identify_languages(docs.drop("text_key"), prototypes).collect()
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
        assert 0 <= r["score"] <= 1
    assert language_id.with_known_language(docs, prototypes).columns == docs.columns


def test_unlabelled_texts_with_a_letter_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    lettered = {r[0] for r in rows() if any(map(str.isalpha, r[1] or ""))}
    assert {r["doc_id"] for r in kept.collect()} == lettered


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_round_trip(docs, by_word):
    from tokenizers import Tokenizer

    path = token_files.word_tokenizer_path()
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.tokenised(docs, path, by_word).collect()}
    for doc_id, text, *_ in rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_special_tokens_keep_their_meaning_in_any_case(spark):
    from tokenizers import Tokenizer

    path = token_files.word_tokenizer_path()
    texts = ["a <|EndOfText|> b", "A<|endoftext|>B c", "<|STARTOFTEXT|>", "<|startoftext|> Word", "<| Word |>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["ids_crc32"] for r in token_files.tokenised(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert found[i] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shard_finds_its_documents_and_no_others():
    keys = np.array([9, 3, 9, 1 << 40, token_files.NO_ID, 9])
    packed = token_files.pack_shard(keys, np.array([2, 0, 1, 3, 1, 1]), np.arange(8))
    shard = token_files.Shard(b"".join(packed))
    assert [shard.get(9, nth).tolist() for nth in range(3)] == [[0, 1], [2], [7]]
    assert [shard.get(int(k)).tolist() for k in keys[[1, 3, 4]]] == [[], [3, 4, 5], [6]]
    assert shard.get(9, 3) is None and all(shard.get(k) is None for k in range(10, 500))
    assert shard.documents()["key"].tolist() == keys.tolist()


def test_token_files_keep_the_order_of_the_mix(spark, docs, tmp_path):
    unnamed = docs.where("doc_id in (4, 5)").withColumn("doc_id", F.lit(None).cast("bigint"))
    path = str(tmp_path / "mix")
    mixing.mixed(docs.union(unnamed)).write.parquet(path)
    stored = sorted((tmp_path / "mix").glob("part-*.parquet"))
    expected = [i for part in stored for i in spark.read.parquet(str(part)).toPandas().doc_id.astype("Int64").tolist()]
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(path), "").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None if str(i) == "<NA>" else i for i in expected]
    assert len(expected) > len(set(map(str, expected))) and any(r["doc_id"] is None for r in found)


def test_model_scores_and_counts(docs):
    training = ~language_id.in_fold(1)
    found = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, training).collect()}
    split = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for r in rows() if zlib.crc32(str(r[0]).encode()) % 5 != 1 for w in split(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text, *_ in rows():
        r, words = found[doc_id], split(text)
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base)
        assert np.isfinite(r["score"]) and r["score"] < 0


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 16)).round(1)  # rounded, so that scores tie
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 16), (503, [float("inf")] * 16)]
    frame = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>")
    table = np.floor(256 * vectors).astype(int)
    got = vector_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()
    want = []
    for q in range(0, 400, 50):
        best = sorted((-int(table[q] @ table[i]), i) for i in range(400) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_every_stage_takes_odd_rows_and_empty_tables(spark, docs, tmp_path):
    benchmark = spark.createDataFrame([(1, rows()[3][1])], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs.union(docs.limit(5)), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = saved(stage(spark, table, str(tmp_path)), name.replace(" ", "-"))
            assert table.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() == table.count()


def test_operators_on_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.without_repeats(none).count() == 0
    assert sharding.shard_plan(none).count() == 0
    assert lm_scoring.score_texts(none, F.lit(True)).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.top_k(vectors, F.lit(True)).count() == 0
