"""Corpus operators on small tables, with odd rows and brute-force comparisons."""

from __future__ import annotations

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
from cohortflow.llm import (
    common,
    decontamination,
    labelled,
    language,
    language_model,
    neighbours,
    packing,
    quality,
    repeats,
    revisits,
    toxicity,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, key string, row string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def _texts() -> list[str | None]:
    base, other = _words(1, 300), _words(2, 300)
    near = base.split()
    near[150] = "changed"
    return [base, base, " ".join(near), other, other[:700] + " " + _words(3, 90), None, "", " \t\n", "two words",
            "ab " * 400, "é" * 350, _words(4, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "k", "r") for i, t in enumerate(_texts())], SCHEMA)


def test_repeats_match_brute_force(docs):
    texts = [(t or "").encode() for t in _texts()]
    seen = Counter(t[i : i + repeats.LENGTH] for t in texts for i in range(len(t) - repeats.LENGTH + 1))
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - repeats.LENGTH + 1):
            if seen[text[i : i + repeats.LENGTH]] > 1:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
        assert bytes(found[k]["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s["end"] - s["start"] for s in found[k]["removed"]) == sum(gone)


def test_no_starts_make_no_runs():
    none = np.zeros(0, dtype=np.int64)
    assert [len(x) for x in repeats._runs(none, none)] == [0, 0, 0]
    runs = repeats._runs(np.array([2, 1, 1, 1]), np.array([5, 4, 3, 9]))
    assert [x.tolist() for x in runs] == [[1, 1, 2], [3, 9, 5], [4, 9, 5]]


@pytest.mark.parametrize("group", [1, 20_000])
def test_repeats_across_ranges(docs, monkeypatch, group):
    expected = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "GROUP_BLOCKS", group)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()} == expected


def test_marks_behind_rare_letters_keep_the_ids_of_the_tokenizer():
    words = packing.WordIds(open(VOCABULARY, encoding="utf-8").read())
    for text in ("İ. İ, İ!", "ſo. É! ok, Ok.", "ﬁ, ǅ. ß!"):
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), dtype="<u4").tolist() == ids


def test_packing_is_an_exact_cut_without_gaps(docs):
    rows = packing.pack_documents(docs, VOCABULARY, capacity=64).collect()
    tokenizer = packing.WordIds(open(VOCABULARY, encoding="utf-8").read()).tokenizer
    by_sequence: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    for k, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for r in pieces[k]:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4")
            assert (r["start"], r["ids_crc32"]) == (64 * r["piece"], zlib.crc32(part.tobytes()))
        assert sum(r["length"] for r in pieces[k]) == len(ids)


def test_leaks_are_found_whole_and_nothing_else(spark, docs):
    items = spark.createDataFrame(
        [(1, _words(20, 30) + ". " + _words(21, 8) + "."), (2, _words(22, 40)), (3, None), (4, "")], "item_id long, text string")
    texts = {r["item_id"]: r["text"] for r in items.collect()}
    added = docs.unionByName(spark.createDataFrame(
        [(100, _words(30, 75) + " " + texts[1] + " " + _words(31, 50), None, None, None),
         (101, texts[2].upper(), None, None, None), (102, texts[1][:80] + _words(32, 90), None, None, None)], SCHEMA))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(added, items).collect()}
    assert found == {(100, 1), (101, 2)}


def test_language_model_is_normalised_and_counts_are_exact(spark, docs):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") != 3).collect()}
    words = [(t or "").lower().split() + ["\n"] for t in _texts()]
    counts = Counter(w for k, ws in enumerate(words) if k != 3 for w in ws)
    total, divisor = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for k, ws in enumerate(words):
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert rows[k]["train_tokens"] == total
        assert rows[k]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / divisor) for w in ws))
    model = language_model.LogBilinear(np.array([5.0, 3.0, 2.0]))
    model.out += np.random.default_rng(0).normal(size=model.out.shape).astype(np.float32)
    every = np.arange(3)
    assert np.exp(model.log_probabilities(every, np.full(3, 1), np.full(3, 3))).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_learns_the_context_of_every_frequent_word(spark):
    # Made-up pairs of words that always follow each other; all 3,000 words are equally frequent.
    rng = random.Random(3)
    pairs = [(f"a{k}", f"b{k % 30}x{k}") for k in range(1500)]
    texts = [" ".join(w for p in rng.sample(pairs, 1500) for w in p) for _ in range(60)]
    wrong = " ".join(w for k in range(1500) for w in (pairs[k][0], pairs[(k + 750) % 1500][1]))
    rows = [*enumerate(texts), (100, " ".join(w for p in pairs for w in p)), (101, wrong)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(table, F.col("doc_id") < 100).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert (found[100]["score"] - found[101]["score"]) / 1500 > 0.5


def test_languages_without_letters_are_undetermined(spark):
    sample = {"aa": "kata mira sola " * 40, "bb": "zub wex quv yoz " * 40}
    texts = [(1, "mira kata sola kata"), (2, "quv zub yoz wex"), (3, None), (4, "12 !?"), (5, ""), (6, "½ ² 12")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = language.identify_languages(table, language.PhraseModel(sample)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und", 6: "und"}


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_classifiers_tell_held_out_texts(spark, name):
    # Made-up texts: shouting stands for bad quality, one invented word for toxicity.
    rows, labels = [], []
    for k in range(240):
        bad, text = k % 2, _words(k, 40)
        marked = text.upper().replace(" ", "!! ") if name == "quality" else text + " grumbol " + _words(k + 999, 5)
        rows.append((k, marked if bad else text, "en"))
        labels.append((k, 1 - bad if name == "quality" else bad))
    rows += [(900, None, None), (901, "", "en")]
    table, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, f"doc_id long, {name} int")
    if name == "quality":
        scored = quality.with_quality(table, quality.fit_quality(table, known))
    else:
        scored = toxicity.with_toxicity(table, toxicity.fit_toxicity(table, known))
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 242
    assert np.mean([(found[k] >= 0.5) == y for k, y in labels]) > 0.95


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_classifiers_learn_from_long_texts(spark, name):
    # Made-up texts: one label is only given to long ones, which hold an invented word.
    rows = [(k, _words(k, 30) if k % 2 else f"{_words(k, 40)} GRUMBOL!! " * 260, "en") for k in range(60)]
    labels = [(k, k % 2 if name == "quality" else 1 - k % 2) for k in range(60)]
    table, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, f"doc_id long, {name} int")
    if name == "quality":
        scored = quality.with_quality(table, quality.fit_quality(table, known))
    else:
        scored = toxicity.with_toxicity(table, toxicity.fit_toxicity(table, known))
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert np.mean([(found[k] >= 0.5) == y for k, y in labels]) > 0.95


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(2)
    points = [[float(x) for x in v] for v in rng.normal(size=(30, 5))]
    points[7] = points[8]
    rows = [*enumerate(points), (40, None), (41, [0.0] * 5), (42, [1.0, float("nan"), 0.0, 0.0, 0.0]), (43, [1.0, None, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    matrix = np.array(points)
    expected = {q: sorted((i for i in range(30) if i != q), key=lambda i: (-(matrix[i] * matrix[q]).sum(), i))[:4] for q in (0, 10, 20)}
    assert found == expected
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://A.example:80/x#top", "2026-01-01 00:00:00", 200, "d1", {"ETag": "1", "Server": "s"}),
            (2, "http://a.example/x", "2026-01-03 00:00:00", 200, "d2", {"ETag": "2", "Server": "s"}),
            (3, "http://a.example/x", "2026-01-02 00:00:00", 304, None, {"etag": 'W/1', "Date": "new", "Server": "t"}),
            (4, "http://a.example/x", "2026-01-09 00:00:00", 304, None, {"etag": "1"}),
            (5, "http://b.example/", "2026-01-09 00:00:00", 304, None, None),
            (6, None, "2026-01-09 00:00:00", 304, None, None)]
    table = spark.createDataFrame(rows, "capture_id long, url string, at string, status int, digest string, headers map<string,string>")
    table = table.withColumn("captured_at", F.to_timestamp("at")).withColumn("body", F.col("digest"))
    found = {r["capture_id"]: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: r["outcome"] for k, r in found.items()} == {3: "resolved", 4: "changed", 5: "missing", 6: "missing"}
    assert (found[3]["original_id"], found[3]["body"]) == (1, "d1")
    assert found[3]["headers"] == {"etag": "W/1", "date": "new", "server": "s"}


def test_leaks_are_dropped_whatever_their_ids(spark, tmp_path):
    item = _words(22, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (5, item + " " + _words(40, 30)), (5, _words(41, 80)), (None, _words(42, 80)), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == set(rows[2:])


@pytest.mark.parametrize("label", [None, 0])
def test_all_documents_stay_without_examples_of_both_labels(spark, docs, tmp_path, label):
    known = [] if label is None else [(k, label) for k in range(13)]
    spark.createDataFrame(known, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_a_longer_array_leaves_the_others_their_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.9, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 1.0, 0.0]), (5, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, F.lit(True), 1).collect()}
    assert found == {(0, 1), (1, 0), (2, 1), (3, 4), (4, 3)}


def test_languages_of_large_scripts_are_told_apart():
    # Made-up languages: each draws its words from 300 Chinese characters of its own, and one uses Latin letters.
    rng = random.Random(8)
    draw = lambda low: " ".join("".join(chr(low + rng.randrange(300)) for _ in range(2)) for _ in range(1500))
    model = language.PhraseModel({"aa": draw(0x4E00), "bb": draw(0x5E00), "cc": "kata mira sola " * 900})
    texts = [draw(0x4E00)[:200] for _ in range(20)] + [draw(0x5E00)[:200] for _ in range(20)] + ["sola kata"]
    assert model.identify(texts)[0] == ["aa"] * 20 + ["bb"] * 20 + ["cc"]


def test_suffixes_of_a_range_are_sorted_in_small_pieces(monkeypatch):
    rng = np.random.default_rng(8)
    blocks = [bytes(rng.integers(97, 123, repeats.LENGTH + 4, dtype=np.uint8)) for _ in range(300)]
    blocks[151] = blocks[150]
    batch = pa.RecordBatch.from_pydict({
        "key": pa.array(range(300), pa.int64()), "gram": pa.array([i // 2 for i in range(300)], pa.int64()),
        "part": pa.array([0] * 300, pa.int64()), "shared": [False] * 300, "first": pa.array([0] * 300, pa.int32()), "bytes": blocks})
    sizes, tokens = [], repeats.suffix_tokens
    monkeypatch.setattr(repeats, "PIECE_ROWS", 25)
    monkeypatch.setattr(repeats, "suffix_tokens", lambda data: sizes.append(len(data)) or tokens(data))
    found = [row for part in repeats._sorted_range(iter([batch])) for row in part.to_pylist()]
    assert [(r["key"], r["first"], r["last"]) for r in found] == [(150, 0, 4), (151, 0, 4)]
    assert max(sizes) <= 26 * (repeats.LENGTH + 4) and sum(sizes) == 300 * (repeats.LENGTH + 4)


def test_a_filter_on_cut_texts_cuts_them_once(spark, docs, capsys):
    corpus_pipeline.cut_repeated_passages(spark, docs.select("doc_id", "text"), "").explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"[-+] ArrowEvalPython", plan)) == 1


def test_only_likely_matches_reach_a_join(spark):
    rows = spark.range(20_000).selectExpr("id as a", "if(id % 7 = 0, null, id) as b")
    keys = rows.where("a % 100 = 0").selectExpr("cast(a as int) as x", "b as y")
    left = {r["a"] for r in common.likely_matches(rows, keys, ["a", "b"], ["x", "y"]).collect()}
    assert left >= set(range(0, 20_000, 100)) and len(left) < 220
    assert common.likely_matches(rows, keys.limit(0), ["a"], ["x"]).isEmpty()


def test_texts_without_a_label_are_not_shuffled(spark, docs, capsys):
    labels = spark.createDataFrame([(0, 1), (3, 0)], "doc_id long, quality int")
    found = labelled.labelled_texts(docs, labels, "quality", F.lit(True))
    assert sorted((r["text"], r["label"]) for r in found.collect()) == sorted([(_texts()[0], 1), (_texts()[3], 0)])
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
