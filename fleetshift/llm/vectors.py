"""Approximate nearest neighbours by cosine, with an adaptive scan over dimensions.

Vectors are put into lists around centres; a query looks into its nearest lists only. There, vectors turned by
one random rotation are compared a block of columns at a time. After a rotation any columns are a fair sample
of the whole distance, so a test on the partial distance drops most candidates early. Survivors are compared
in full with the original vectors in double precision.

Equal vectors are searched for once, and only as many of them are candidates as an answer can hold.
Vectors that are null, all zero, of another length than most or with null or non-finite parts take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = 16  # columns that are compared between two tests
CAUTION = 2.1  # how far, in standard errors, a partial distance must lie beyond the limit


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; centres without vectors stay where they are."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        sums = np.stack([np.bincount(own, column, len(centres)) for column in sample.T], 1)
        length = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def scan_list(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and cosines of its `k` nearest vectors, ties to the smaller id.

    All rows have length one; the rotation serves only the tests.
    """
    turned, asked, width = vectors @ rotation, queries @ rotation, vectors.shape[1]
    for query, q in zip(queries, asked):
        alive = np.arange(len(vectors))
        partial = ((turned[:, :COLUMNS] - q[:COLUMNS]) ** 2).sum(1)
        if len(alive) > k:
            # The whole distances of the k nearest so far are a limit that the answer cannot exceed.
            first = np.argpartition(partial, k - 1)[:k]
            limit = ((turned[first] - q) ** 2).sum(1).max() + 1e-9
            for seen in range(COLUMNS, width, COLUMNS):
                keep = partial * (width / seen) <= limit * (1 + CAUTION / math.sqrt(seen)) ** 2
                alive, partial = alive[keep], partial[keep]
                ahead = slice(seen, seen + COLUMNS)
                partial = partial + ((turned[alive, ahead] - q[ahead]) ** 2).sum(1)
            alive = np.union1d(alive[partial <= limit], first)
        cosine = (vectors[alive] * query).sum(1)
        best = np.lexsort((ids[alive], -cosine))[:k]
        yield alive[best], cosine[best]


def in_blocks(rows: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
    """Stored `rows` with `block`, by a hash of `key`, each of about `size` rows at most, and the number of blocks."""
    stored = rows.checkpoint()
    blocks = max(1, math.ceil(stored.count() / size))
    return stored.withColumn("block", F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))), blocks


def nearest_neighbours(
    rows: DataFrame, asked: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, probed: float = 0.6, sample: int = 20_000, part_rows: int = 4_096, block_rows: int = 8_192
) -> DataFrame:
    """The `k` nearest other rows found for every row where `asked` holds: query_id, rank (from 1), `key`, score.

    Centres are fitted on about `sample` vectors, a bounded sample that comes to the driver; every vector is
    listed. There are as many lists as the root of the number of different vectors, 2,048 at most, and long
    lists are scanned in parts of about `part_rows`, for about `block_rows` queries at a time.
    Each query looks into the share `probed` of the lists, and into more
    where those hold too few vectors for an answer. The default
    suits vectors without clusters, clustered ones need far less. `key` tells rows apart.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    good = rows.where(usable(F.col(vector))).select(F.col(key).alias("id"), values.alias("v"), asked.alias("asked"))
    copies = Window.partitionBy("v").orderBy("id")
    some = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v", "copy").checkpoint()
    lengths = some.where("copy = 1").groupBy(F.size("v")).count().orderBy(F.desc("count"), F.size("v")).first()
    found = "query_id long, rank int, id long, score double"
    if lengths is None:
        return spark.createDataFrame([], found).withColumnRenamed("id", key)
    width, count = lengths
    some = some.where(F.size("v") == width)
    chosen = some.where((F.col("copy") == 1) & (F.pmod(F.xxhash64("id", F.lit("centre")), F.lit(1_000_003)) < sample / count * 1_000_003))
    fitted = np.array([r.v for r in (chosen.select("v").collect() or some.select("v").limit(1).collect())])
    centres = fit_centres(unit(fitted), min(2_048, max(1, math.isqrt(count))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]
    sent = spark.sparkContext.broadcast((centres, rotation))

    def lists(most: int, sizes: np.ndarray | None = None):
        """The nearest `most` lists; given the `sizes` of all, further ones until they hold a whole answer."""

        @F.pandas_udf("array<int>")
        def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out = []
                for i in range(0, len(batch), 4_096):
                    close = unit(np.stack(batch[i : i + 4_096])) @ sent.value[0].T
                    order = np.argsort(-close, axis=1, kind="stable").astype(np.int32)
                    short = 0 if sizes is None else (sizes[order].cumsum(1) < k + 1).sum(1) + 1
                    out += [row[:n] for row, n in zip(order, np.maximum(most, short) + np.zeros(len(order), int))]
                yield pd.Series(out, dtype=object)

        return near.asNondeterministic()(F.col("v"))

    listed = some.withColumn("list", lists(1)[0]).checkpoint()
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / part_rows).alias("parts"), F.count("*").alias("size")).checkpoint()
    sizes = np.zeros(len(centres), np.int64)
    for r in parts.collect():
        sizes[r["list"]] = r["size"]
    parts = parts.drop("size")
    candidates = listed.join(parts, "list").select("list", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.col("id").alias("near"), F.col("v").alias("w"))
    queries = good.where("asked").where(F.size("v") == width)
    first = some.where("copy = 1").select("v", F.col("id").alias("same"))
    named = queries.join(first, "v").select("id", "same")
    searched = queries.groupBy("v").agg(F.lit(1)).join(first, "v").select("v", F.col("same").alias("id"))
    searched, blocks = in_blocks(searched, "id", block_rows)
    probing = searched.select("block", "id", "v", F.explode(lists(math.ceil(probed * len(centres)), sizes)).alias("list")).join(parts, "list")
    probing = probing.select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "block", "id", "v")
    candidates = candidates.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def scan(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"same": [], "id": [], "score": []})
        ids = vectors["near"].to_numpy()
        hits = scan_list(unit(np.stack(queries["v"])), unit(np.stack(vectors["w"])), sent.value[1], ids, k + 1)
        same, near, score = zip(*((np.full(len(at), q), ids[at], cosine) for q, (at, cosine) in zip(queries["id"], hits)))
        return pd.DataFrame({"same": np.concatenate(same), "id": np.concatenate(near), "score": np.concatenate(score)})

    cell = ["list", "part", "block"]
    cells = probing.groupBy(*cell).cogroup(candidates.groupBy(*cell))
    hits = cells.applyInPandas(scan, "same long, id long, score double")
    order = lambda by: Window.partitionBy(by).orderBy(F.desc("score"), "id")
    best = hits.withColumn("place", F.row_number().over(order("same"))).where(F.col("place") <= k + 1).drop("place")
    answers = named.select(F.col("id").alias("query_id"), "same").join(best, "same").where("id != query_id")
    ranked = answers.withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
