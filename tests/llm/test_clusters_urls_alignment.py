"""Clusters, URL verdicts and token alignments against brute force. All rows are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetshift.llm import alignment, clustering, queries, url_rules
from fleetshift.llm.perfect_hash import PerfectHash


def lloyd(rows, clusters, rounds, scale=256):
    """Every vector against every centroid, in whole numbers."""
    points = {i: [int(np.floor(float(x) * scale)) for x in v] for i, v in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in start]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 64))
    data = (centres[rng.integers(9, size=700)] + rng.normal(size=(700, 64)) * 0.7).astype(np.float32).round(2)
    data[100:330] = data[99]  # a third of all vectors are one
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [None, [], [0.5] * 63, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64]
    table = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    return rows, table.withColumns({"cluster": F.lit("x"), "distance": F.lit(None)}).repartition(5).checkpoint()


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_clusters_equal_plain_rounds(embeddings, rounds):
    rows, table = embeddings
    found = clustering.cluster_vectors(table, clusters=12, rounds=rounds)
    want, centroids = lloyd(rows, 12, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.rows.collect()} == want
    assert found.centroids.tolist() == centroids


def test_few_bounds_expire(embeddings):
    rows, _ = embeddings
    points = clustering.to_grid(np.array([v for _, v in rows]), 256)
    heaps, centroids, moved = clustering.Heaps(9), points[:90:10], np.zeros(9)
    clustering.assign(points, heaps, centroids, moved, True)
    assert heaps.clusters().tolist() == clustering.compare(points, centroids)[0].tolist()
    again = clustering.Heaps(9, *heaps.packed())
    assert len(again.pop_expired(moved + 1)[0]) < len(points) / 10


def test_clusters_of_few_huge_and_no_vectors(spark, embeddings):
    table = spark.createDataFrame([(7, [1e300, -1e300]), (8, [0.0, 0.001]), (8, [0.0, 0.001]), (None, [0.0, -0.001])], "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.distance) for r in clustering.cluster_vectors(table, width=2).rows.collect()}
    assert found == {(7, 0), (8, 0), (None, 0)}
    assert clustering.cluster_vectors(embeddings[1].limit(0)).rows.count() == 0


def test_embedding_clusters_add_up(spark, data_root):
    found = queries.embedding_clusters(spark, os.path.join(data_root, "sf0.001")).collect()
    spread = Counter()
    for r in found:
        spread[r.cluster] += r.distance
    assert found and all(r.cluster_inertia == spread[r.cluster] and r.inertia == spread.total() for r in found)
    assert len({r.centroid_sha256 for r in found}) <= 40 and all(len(r.centroid_sha256) == 64 for r in found)


URLS = [
    "https://A.Example.ORG/es/1", "http://example.org/en/12?x", "http://example.org/en/2#y", "http://x.com/de/", "http://com/fr/", "http://telecom/fr/",
    "http://a.net", "http://a.net?b/c", "x://y://z/p", "no url", "", None, "http://Ä.Com/de/ß?q#f", "http://a.org", "http://a.org:80/es/", "h\nttp://a.com\n/fr/",
]


def plain_verdict(url):
    """Host, path and rule by string methods."""
    _, sign, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if sign else ""
    path = re.split("[?#]", rest[len(host) :])[0] if sign else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_rules.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max((r.text for r in fits), key=len, default=None)


def test_written_rules_decide(spark):
    table = spark.createDataFrame([(i, u, "a", "b") for i, u in enumerate(URLS)], "page_id long, url string, host string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(table.union(table.limit(3))).collect()}
    verdicts = {r.text: r.verdict for r in url_rules.RULES}
    for i, url in enumerate(URLS):
        host, path, rule = plain_verdict(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == verdicts.get(rule, found[i].verdict) and found[i].verdict in ("allow", "block")
    assert {r.verdict for r in url_rules.judge_urls(table.where("url = 'no url'")).collect()} == {"allow"}
    assert url_rules.judge_urls(table.limit(0)).count() == 0


def test_mined_rules_generalise_from_labels(spark):
    rng = random.Random(1)
    words = "house garden flower bird river bright morning".split()
    rows = []
    for i in range(900):
        bad, known = rng.random() < 0.4, i % 3 > 0
        pair = ["casino", "win"] if bad else [["casino", "history"], ["win", "chess"], ["walks", "tea"]][rng.randrange(3)]
        path = "/".join(rng.sample(words, 2) + pair)
        rows.append((None if i == 5 else i, f"http://s{rng.choice('abc')}.{'shop' if known else 'net'}/{path}/{i}", bad, known))
    table = spark.createDataFrame(rows, "page_id long, url string, bad boolean, known boolean")
    label = F.when(F.col("bad"), "block").otherwise("allow")
    marked = table.withColumn("tokens", url_rules.url_tokens(F.col("url"))).withColumn("label", F.when(F.col("known"), label))
    mined = url_rules.mine_rules(marked, "tokens", "label", support=0.02).collect()
    assert (["path:casino", "path:win"], "block") in [(r.needs, r.verdict) for r in mined]
    known = marked.where("known").select("tokens", "label").distinct().collect()
    for r in mined:
        same = [x for x in known if set(r.needs) <= set(x.tokens)]
        share = sum(x.label == r.verdict for x in same) / len(same)
        assert share == pytest.approx(r.confidence) and share >= 0.7 and r.token in r.needs
    rules = [url_rules.Rule("block", "shop", f"/{a}/{b}/casino/win/") for a in words for b in words] + [url_rules.Rule("allow", "shop", "/")]
    found = url_rules.judge_urls(table, rules=rules, support=0.02)
    right = found.join(table, "page_id").where(~F.col("known") & ((F.col("verdict") == "block") == F.col("bad"))).count()
    assert right == table.where("not known and page_id is not null").count()


def test_perfect_hash():
    keys = np.random.default_rng(0).choice(2**48, 50_000, replace=False)
    index = PerfectHash(keys)
    assert sorted(index.places(keys)) == list(range(len(keys)))
    assert index.places(np.arange(100)).max() < len(keys) and PerfectHash(keys[:0]).places(keys[:2]).tolist() == [-1, -1]


def plain_alignment(texts, tokenizers):
    """Whole texts through both libraries, groups from the sets of byte offsets, counts in a dictionary."""
    a = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    sign = alignment.Aligner(a.to_str(), b.serialized_model_proto()).a_bytes
    docs = []
    for text in texts:
        ours, theirs = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        pieces = [b.id_to_piece(i) for i in theirs]
        sides = [[sign[i] for i in ours], [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            docs.append(([], [], []))
            continue
        offsets = [np.cumsum([*map(len, s)]).tolist() for s in sides]
        common = set(offsets[0]) & set(offsets[1])
        cuts = [[0, *(i for i, end in enumerate(o, 1) if end in common)] for o in offsets]
        groups = [(ours[a:b], theirs[c:d]) for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        docs.append((ours, theirs, groups))
    counts = Counter(p for *_, groups in docs for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    out = []
    for ours, theirs, groups in docs:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)
        out.append((len(ours), len(theirs), len(groups), len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links), text))
    return out


ODD_TEXTS = [
    "two  spaces \n\n and\tlines;\r\n  x ", " starts with one", "\nstarts with a line", "a▁b", "café ① ﬁ 日本語の文 é", "<|endoftext|> <s> </s>", "\x1f.\x1f it's",
    "\x00", " ", "\u3000wide\u3000", "\xa0\xa0x\u2028y \x85", "for(;;);\r\n{\r\n}", "x" * 3_000, "🙂🙂 👩‍👩‍👧", "end\t\n", "tab\t tab\n\tz",
]


@pytest.mark.parametrize("held", [4_000_000, 1_000])
def test_alignment_equals_whole_texts(spark, docs, tokenizers, held):
    extra = spark.createDataFrame([(1_000 + i, t) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(extra).withColumn("pair", F.lit("x")).repartition(3).checkpoint()
    files = [os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = {r.doc_id: tuple(r.alignment) for r in alignment.align_texts(table, *files, held=held).collect()}
    rows = table.select("doc_id", "text").collect()
    want = dict(zip((r.doc_id for r in rows), plain_alignment([r.text for r in rows], tokenizers)))
    assert {i: f for i, f in found.items() if f != want[i]} == {}
    assert len(found) == len(rows)


def test_pair_counts_are_exact(spark):
    seen = spark.range(0, 49 * 300, 1, 49).select((F.col("id") % 300).alias("pair"), F.pmod(F.xxhash64("id"), F.lit(50)).alias("n")).checkpoint()
    want = {r.pair: r.n for r in seen.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    found = alignment.count_segment(seen, 300).of(np.arange(300))
    assert dict(enumerate(found.tolist())) == want


def test_alignment_of_nothing(spark, docs, empty, tokenizers):
    files = [os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_texts(empty, *files).count() == 0
    nulls = alignment.align_texts(docs.where("text is null"), *files).collect()
    assert [tuple(r.alignment) for r in nulls] == [(0, 0, 0, 0, 0, 0, "")]
