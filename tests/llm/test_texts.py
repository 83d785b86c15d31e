"""Text operators against plain versions, round trips and held-out rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetshift.llm import bpe, language, language_model, licenses, quality, simhash, toxicity
from fleetshift.llm.words import WordMemo, count_words


def test_language_of_unseen_texts(spark, docs, tokenizers):
    model = language.fit_languages(docs.where("doc_id < 40"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = docs.select("doc_id", "lang", language.predict_language(F.col("text"), model).alias("p")).collect()
    assert len(found) == 69
    for r in found:
        if r.doc_id in (62, 63, 64, 65):
            assert tuple(r.p) == ("und", 0.0)
        elif r.doc_id < 62:
            assert r.p.lang == r.lang and 0.5 < r.p.score <= 1


def test_segmentations_are_summed():
    model = language.SegmentationModel(["x"], ["▁a", "ab", "b"], "ab")
    pieces = len(model.chance) - 1  # all pieces are equally likely before training
    # ▁|a|b, ▁a|b and ▁|ab
    assert model.log_likelihood(["ab"])[0, 0] == pytest.approx(math.log(1 / pieces**3 + 2 / pieces**2))


def test_language_without_training_rows(empty, docs, tokenizers):
    model = language.fit_languages(empty, os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert {tuple(r.p) for r in docs.select(language.predict_language(F.col("text"), model).alias("p")).collect()} == {("und", 0.0)}


def test_tokens_equal_the_library(spark, docs, empty, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    signs = ["a", "é", " ", "\n", "'s", "1", "²", "一", "\x1c", "\u0085", " ", "_", "!!", "<|endoftext|>", "😀", "́", "the"]
    rng = random.Random(1)
    mixed = spark.createDataFrame([("".join(rng.choices(signs, k=rng.randrange(12))),) for _ in range(1_500)], "text string")
    codec = bpe.Codec(spark, path, bpe.frequent_words(docs))
    for table in (docs.where("text is not null"), mixed):
        done = table.select("text", codec.encode(F.col("text")).alias("ids")).withColumn("back", codec.decode(F.col("ids"))).collect()
        both = table.select("text", codec.encode_and_decode(F.col("text")).alias("coded")).select("text", "coded.ids", F.col("coded.text").alias("back"))
        assert both.collect() == done
        assert [r.ids for r in done] == [x.ids for x in library.encode_batch([r.text for r in done], add_special_tokens=False)]
        assert all(r.back == r.text for r in done)
    assert docs.where("text is null").select(codec.encode(F.col("text"))).first()[0] == []
    assert bpe.frequent_words(empty) == [] and empty.select(codec.encode(F.col("text"))).count() == 0


def test_lexicon_shares_endings_and_finds_only_its_words(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    words = [a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"s", b"ed", b"ing")]
    lexicon = bpe.Lexicon(words, vocabulary)
    assert lexicon.table.shape[1] < 16
    assert list(lexicon.find([*words, b"walke", b"wal", b"zebra"])) == [*vocabulary.merge(words), None, None, None]


def test_simhash_bits_and_links(spark, docs, empty):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for flips in range(1, 7):
            prints.add(p ^ sum(1 << i for i in rng.sample(range(64), flips)))
    signed = {p - 2**64 if p >= 2**63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    links = {frozenset(r) for r in simhash.fingerprint_links(table, "bits").collect()}
    assert links == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == 69 and found[60].component == found[61].component == found[1].component == 1
    assert {found[i].bits for i in (62, 63, 64)} == {0} and {found[i].component for i in (62, 63, 64)} == {62}
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_counts(spark, docs, empty, tokenizers):
    vocabulary = os.path.join(tokenizers, "piece_bpe_32k.model")
    extra = spark.createDataFrame([(100, "a b c d e x a b c d e f\nsame line\n \nsame line # $")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(extra).select("doc_id", "text", quality.measure_text(spark, F.col("text"), vocabulary).alias("f"))
    for r in rows.collect():
        words = (r.text or "").encode().split()
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.f.n_words, r.f.n_repeat_words) == (len(words), len(inside))
        assert r.f.word_chars == sum(len(w.decode()) for w in words)
        if r.doc_id == 100:
            assert (r.f.n_symbols, r.f.n_dup_lines) == (2, 0)
    judged = {r.doc_id: r for r in quality.judge_tokens(rows.checkpoint(), "f", F.lit(None)).select("doc_id", "natural", quality.too_little_text(F.col("f")).alias("little")).collect()}
    assert all(judged[i].natural and not judged[i].little for i in range(60))
    assert judged[62].little and judged[66].little and not judged[66].natural
    assert empty.select(quality.measure_text(spark, F.col("text"), vocabulary)).count() == 0


def test_toxicity_on_unseen_texts(spark, docs):
    rng = random.Random(3)  # made-up insults among plain words
    clean = [(i, " ".join(rng.choices("river stone cloud meadow winter summer lantern harbour".split(), k=60))) for i in range(300)]
    rows = [(i, t if i % 3 else t.replace("stone", "dumbhead").replace("cloud", "nastyface")) for i, t in clean]
    texts = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(151, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(texts, labels)
    score = {r.doc_id: r.s for r in texts.select("doc_id", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()}
    assert all((score[i] > 0.5) == (i % 3 == 0) for i in range(150, 300)) and score[900] == score[901] < 0.3
    assert toxicity.fit_toxicity(texts, labels.limit(0)) is None


def test_language_model_counts_and_probabilities(spark, docs, empty):
    learn = F.col("doc_id") % 7 != 2
    train = docs.where(learn)
    scored = {r.doc_id: r for r in language_model.score_texts(docs, learn, words=12, frequent=20, width=4).collect()}
    words = lambda t: (t or "").encode().lower().split()
    counts = Counter(w for r in train.collect() for w in [*words(r.text), "end"])
    total = sum(counts.values())
    for r in docs.collect():
        own, got = [*words(r.text), "end"], scored[r.doc_id]
        assert (got.n_tokens, got.train_tokens, got.n_known) == (len(own), total, sum(counts[w] > 0 for w in own))
        assert got.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert got.score < 0
    model = language_model.LogBilinear.start(language_model.np.full(9, 1 / 9), 4)
    near, far, normaliser = model.tables()
    chances = language_model.np.exp(near[:, None] + far[None] - normaliser[..., None])
    assert chances.sum(-1) == pytest.approx(1, abs=1e-4)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_scores_each_row_once(spark):
    texts = [(1, "a b b c"), (1, "a b b c"), (1, "d"), (None, "b e"), (None, None), (2, "z z a")]  # the last is not learnt from
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for frequent in (3, 100):  # rarer words are joined, and must not meet rows of the same key
        scored = language_model.score_texts(rows, F.col("doc_id").isNull() | (F.col("doc_id") != 2), words=4, frequent=frequent, width=2)
        found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in scored.collect())
        assert found == [(0, 1, 1, 16), (0, 3, 3, 16), (1, 2, 2, 16), (1, 5, 5, 16), (1, 5, 5, 16), (2, 4, 2, 16)]


def test_language_model_learns_what_follows(spark):
    said = ["red apple sweet pear", "old stone cold iron", "sweet pear red apple", "cold iron old stone"]
    rows = spark.createDataFrame([(i, " ".join(said[(i * k) % 4] for k in (1, 2, 3))) for i in range(400)], "doc_id long, text string")
    asked = rows.union(spark.createDataFrame([(1_000, "red apple sweet pear"), (1_001, "apple red pear sweet")], rows.schema))
    scores = {r.doc_id: r.score for r in language_model.score_texts(asked, F.col("doc_id") < 1_000).where("doc_id >= 1000").collect()}
    assert scores[1_000] > scores[1_001] + 1


def test_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([("a", 90), ("b", 40), ("c", 40), ("d", 3), ("e", 1)], "word string, n long")
    assert [language_model.most_frequent(counts, k) for k in (0, 2, 3)] == [[], [("a", 90)], [("a", 90), ("b", 40), ("c", 40)]]
    assert len(language_model.most_frequent(counts, 9)) == 5


def test_language_model_does_not_depend_on_the_layout(spark, docs):
    def scores(rows, **more):
        return {r.doc_id: r.score for r in language_model.score_texts(rows, F.lit(True), words=30, width=4, **more).collect()}

    few, many = scores(docs.coalesce(1), part_tokens=9_000), scores(docs.repartition(13), part_tokens=9_000)
    assert few == pytest.approx(many, rel=1e-5)


def test_license_notices(spark):
    notice = licenses.NOTICES["Apache-2.0"]
    edited = notice.replace("Licensed", "Provided")
    texts = [f"one two {notice} three {notice}", edited, "the license of the apache helicopter", None, "", "word " * 20_000 + licenses.NOTICES["MIT"]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n for r in rows.select("doc_id", licenses.find_licenses(F.col("text"))["notices"].alias("n")).collect()}
    assert [n.license for n in found[0]] == ["Apache-2.0"] * 2 and texts[0][found[0][0].start : found[0][0].end] == notice[:-1]
    assert [n.coverage for n in found[1]] == [pytest.approx(6 / 7)]
    assert [len(found[i]) for i in (2, 3, 4)] == [0, 0, 0] and found[5][0].license == "MIT"


def test_license_wordings():
    scanner = licenses.Scanner(licenses.NOTICES, 0.8)
    names = lambda text: [n["license"] for n in scanner.scan(text)]
    gnu = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    assert names("Intro. Licensed under the MIT License. More.") == ["MIT"]
    assert names(gnu.format("Frobnicate", "General Public License", 3)) == ["GPL-3.0"]
    assert names(gnu.format("Frobnicate", "General Public License", 2)) == ["GPL-2.0"]
    assert names(gnu.format("Frobnicate", "Lesser General Public License", 3)) == ["LGPL-3.0"]
    assert names(gnu.format("Frobnicate", "Affero General Public License", 3)) == ["AGPL-3.0"]
    assert names("This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License") == ["CC-BY-SA-4.0"]
    assert names("// SPDX-License-Identifier: MPL-2.0\nint x;") == ["MPL-2.0"]
    assert names("Released under the Frobnicate License. Licensed under the Apache License, Version 7.5.") == []
    assert names("İ. Distributed under the ISC license") == ["ISC"]


def test_full_license_texts():
    scanner = licenses.Scanner(licenses.NOTICES, 0.8)
    texts = {n.removesuffix("/text"): t for n, t in licenses.NOTICES.items() if n.endswith("/text")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "CC0-1.0", "Unlicense"} <= texts.keys()
    for name, text in texts.items():
        changed = " ".join(w for i, w in enumerate(text.split()) if i % 23 != 5)  # some words are lost
        assert name in [n["license"] for n in scanner.scan("Some words before. " + changed + " And some after.")], name


def test_every_notice_with_enough_words_is_found():
    for size in range(1, 60):
        words = [f"w{i}" for i in range(size)]
        scanner = licenses.Scanner({"X": " ".join(words)}, 0.8)
        lost = size - next(k for k in range(size + 1) if k / size >= 0.8)
        longest = sorted(words, key=lambda w: (-len(w), w))[:lost]
        assert len(scanner.scan(" ".join("other" if w in longest else w for w in words))) == 1
    assert [n["license"] for n in licenses.Scanner(licenses.NOTICES, 0.8).scan("Licensed under the MIT License.")] == ["MIT"]


def test_patience_alignment_recurses_into_gaps():
    text, notice = "a x b the cat the dog c".split(), "a b the bird the dog c".split()
    assert [(text[i], notice[j]) for i, j in licenses.align(text, notice)] == [(w, w) for w in "a b the the dog c".split()]


def test_samples_are_spread_over_all_items():
    assert toxicity.spread(list(range(10)), 4) == [0, 2, 5, 7]
    assert toxicity.spread([3, 1], 4) == [3, 1] and toxicity.spread([], 4) == []


def test_memo_keeps_words_asked_for_again():
    asked = []
    memo = WordMemo(lambda words: asked.extend(words) or (np.array([int(w) for w in words]),), limit=10, keep=True)
    for start in range(0, 60, 6):
        words = ["1000", "1000", *map(str, range(start, start + 6)), "2000"]
        assert memo.columns == () or len(memo.columns[0]) <= 20
        rows = memo.rows(words)
        assert memo.columns[0][rows].tolist() == [*map(int, words)]
    assert asked.count("1000") == 1 and len(asked) == 62


def test_words_are_counted_over_several_parts_of_a_task(docs):
    rows = docs.select("text", "lang").collect()
    want = Counter((r.lang, w) for r in rows for w in (r.text or "").encode().lower().split())
    for chars in (1, 5_000, 10**9):
        found = count_words(docs, "text", "lang", lower=True, chars=chars).collect()
        assert {(r.label, r.word.encode()): r.n for r in found} == want


def test_tokens_are_joined_to_texts(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    half, a = vocabulary.merge(["é".encode()[:1], b"a"])  # made up for the test: half a character
    half, a = (np.frombuffer(x, np.int32).tolist() for x in (half, a))
    ids = pa.array([a, None, [], half + a, a + a], pa.list_(pa.int32()))
    assert bpe.decoded(ids, vocabulary).to_pylist() == ["a", "", "", "�a", "aa"]
    assert bpe.decoded(ids[1:3], vocabulary).to_pylist() == ["", ""]
    with pytest.raises((KeyError, IndexError)):
        bpe.decoded(pa.array([[len(vocabulary.tokens)]], pa.list_(pa.int32())), vocabulary)
