"""Shards, mixes, components and vector search against their laws and brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetshift.llm import components, mixing, sharding, vectors


def test_communication_matrix_has_exact_sums():
    counts = [0, 5, 100, 37, 1]
    matrix = sharding.communication_matrix(counts, 4, 7)
    assert [sum(row) for row in matrix] == counts
    assert sorted(map(sum, zip(*matrix))) == [35, 36, 36, 36]


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(5)
    seen = Counter(sharding.draw_without_replacement(rng, 6, 10, 5) for _ in range(20_000))
    for k in range(6):
        chance = sharding.math.comb(6, k) * sharding.math.comb(10, 5 - k) / sharding.math.comb(16, 5)
        assert seen[k] / 20_000 == pytest.approx(chance, abs=0.015)


def test_shards_hold_every_row_once(docs, empty):
    rows = docs.select("doc_id", "key").union(docs.select(F.lit(None).cast("long"), "key").limit(3)).checkpoint()
    placed = sharding.shuffle_into_shards(rows, "doc_id", 5, partition_rows=10).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [14, 14, 14, 15, 15]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(docs.select("doc_id"), "doc_id", 5, partition_rows=10)
    assert sorted(again.collect()) == sorted(sharding.shuffle_into_shards(docs.select("doc_id"), "doc_id", 5, partition_rows=10).collect())
    assert sharding.shuffle_into_shards(empty, "doc_id", 5).count() == 0


def test_excess_is_shared_by_weight():
    assert mixing.share_out([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 260 / 3, 130 / 3])
    assert mixing.share_out([0, 0], [5, 2], 0, 2) == [0, 0]


def test_mix_meets_targets(docs, empty):
    sized = mixing.measure(docs)
    plan = mixing.plan_sources(sized)
    mix = mixing.mix_sources(sized, plan, block_words=16, bucket_rows=7).collect()
    size = {r.key: r for r in sized.collect()}
    taken = Counter()
    for r in mix:
        taken[r.key] += r.words
    assert all(n <= 2 * size[k].size for k, n in taken.items())
    for r in plan.collect():
        assert sum(n for k, n in taken.items() if size[k].source == r.source) == round(r.target)
    texts = mixing.mixed_texts(docs, mixing.mix_sources(sized, plan, block_words=16, bucket_rows=7))
    assert texts.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in texts.collect()) == sum(taken.values())
    none = mixing.measure(empty)
    assert mixing.mix_sources(none, mixing.plan_sources(none)).count() == 0


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)] + [(1_000 + i, 1_001 + i) for i in range(40)] + [(7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {n: r for n, r in root.items() if any(n in pair and pair[0] != pair[1] for pair in links)}


def test_neighbours_reach_recall_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(1_500, 32)).round(3)
    data[200:700] = data[199]  # a third of all vectors are one
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 5, [float("inf")] * 32]
    table = spark.createDataFrame(rows + [(5_000 + 50 * i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, part_rows=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    lengths = np.sqrt((data**2).sum(1))
    hits = 0
    assert set(found) == set(range(0, 1_500, 50))
    for q, near in found.items():
        cosine = data @ data[q] / lengths / lengths[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(1_500), -cosine.round(12)))[:5]
        hits += len(set(best) & set(near))
    assert hits / (5 * len(found)) >= 0.9 and found[250] == [199, 200, 201, 202, 203]
    assert vectors.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_queries_are_searched_in_blocks_of_bounded_size(spark):
    blocked, blocks = vectors.in_blocks(spark.range(2_000), "id", 100)
    assert blocks == 20 and max(r["count"] for r in blocked.groupBy("block").count().collect()) < 200
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)))], "vec_id long, embedding array<double>")
    whole = vectors.nearest_neighbours(table, F.col("vec_id") % 3 == 0).collect()
    assert sorted(whole) == sorted(vectors.nearest_neighbours(table, F.col("vec_id") % 3 == 0, block_rows=20).collect())


def test_small_lists_still_give_whole_answers(spark):
    near = [[1.0, 0.01 * i, 0.0] for i in range(8)]
    table = spark.createDataFrame(list(enumerate([*near, [0.0, 0.0, 1.0], [0.0, -1.0, 0.1]])), "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in vectors.nearest_neighbours(table, F.lit(True)).collect())
    assert found == {i: 5 for i in range(10)}
