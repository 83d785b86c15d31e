"""Centroid clustering on a grid of whole numbers, with heap-ordered bounds.

The rounds give exactly what comparing every vector with every centroid gives, but touch few vectors. When a
vector is compared, the gap between its second nearest and its nearest centroid says how far centroids may move
before it could change its cluster. Each cluster keeps a heap of these gaps, offset by the movement so far, so
that no gap is ever updated: only vectors whose gap is used up are popped and compared again.

Vectors stay in the blocks they are read in, together with their heaps, and are never shuffled. Each round
stores the blocks in the shared checkpoint folder and sends the driver the changed sums of the centroids.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_VALUES = 640_000  # components in a block, 10,000 vectors of 64
STATE = "points binary, gaps binary, places binary, sizes binary"


@dataclass
class Clustering:
    """`rows` has the key, `cluster` and `distance` (squared) of every vector; `centroids` a row of whole numbers each."""

    rows: DataFrame
    centroids: np.ndarray


def is_whole(vector: Column, width: int) -> Column:
    """Exactly `width` components, none null or without a finite value."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite, F.lit(False))


def to_grid(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) for rows of x; what lies so far out that squared distances would pass 64 bits stays at that bound."""
    bound = math.isqrt(2**60 // values.shape[1])
    with np.errstate(over="ignore"):
        return np.clip(np.floor(values.astype(np.float64) * scale), -bound, bound).astype(np.int64)


def compare(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number of equals), its squared distance and that of the next one."""
    most = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    # Sums below 2^53 are exact as doubles, whose products are far faster.
    kind = np.float64 if 4 * int(most) ** 2 * points.shape[1] < 2**53 else np.int64
    p, c = points.astype(kind), centroids.astype(kind)
    squared = (p**2).sum(1)[:, None] - 2 * (p @ c.T) + (c**2).sum(1)
    nearest = squared.argmin(1)
    second = np.partition(squared, 1, 1)[:, 1] if len(c) > 1 else np.full(len(p), np.inf)
    return nearest, squared[np.arange(len(p)), nearest].astype(np.int64), second


class Heaps:
    """For each cluster of a block the gaps of its vectors, offset by `moved`, with the smallest on top."""

    def __init__(self, clusters: int, gaps: bytes = b"", places: bytes = b"", sizes: bytes = b""):
        pairs = list(zip(np.frombuffer(gaps, np.float64).tolist(), np.frombuffer(places, np.int32).tolist()))
        ends = np.cumsum(np.concatenate([[0], np.frombuffer(sizes, np.int32) if sizes else np.zeros(clusters, np.int32)]))
        self.heaps = [pairs[a:b] for a, b in zip(ends, ends[1:])]

    def pop_expired(self, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places and former clusters of all vectors that centroids may have moved past."""
        places, clusters = [], []
        for cluster, (heap, limit) in enumerate(zip(self.heaps, moved.tolist())):
            while heap and heap[0][0] <= limit:
                places.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return np.array(places, np.int64), np.array(clusters, np.int64)

    def push(self, places: np.ndarray, clusters: np.ndarray, gaps: np.ndarray) -> None:
        for place, cluster, gap in zip(places.tolist(), clusters.tolist(), gaps.tolist()):
            heapq.heappush(self.heaps[cluster], (gap, place))

    def packed(self) -> list[bytes]:
        gaps, places = zip(*(pair for heap in self.heaps for pair in heap))
        return [np.array(gaps).tobytes(), np.array(places, np.int32).tobytes(), np.array([*map(len, self.heaps)], np.int32).tobytes()]

    def clusters(self) -> np.ndarray:
        """The cluster of each place."""
        own = np.empty(sum(map(len, self.heaps)), np.int64)
        for cluster, heap in enumerate(self.heaps):
            own[[place for _, place in heap]] = cluster
        return own


def assign(points: np.ndarray, heaps: Heaps, centroids: np.ndarray, moved: np.ndarray, first: bool) -> np.ndarray:
    """Bring a block's heaps up to date; for each centroid the change of its sums and, last, of its count."""
    places, before = (np.arange(len(points)), None) if first else heaps.pop_expired(moved)
    change = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    if len(places):
        own = np.column_stack([points[places], np.ones(len(places), np.int64)])
        nearest, squared, second = compare(points[places], centroids)
        far = np.sqrt(second)
        # The margin covers the rounding of roots and sums, so that a vector is compared too often, never too seldom.
        gap = np.where(np.isinf(far), np.inf, far - np.sqrt(squared) - 1e-9 * (1 + np.where(np.isinf(far), 0, far)))
        heaps.push(places, nearest, gap + moved[nearest])
        np.add.at(change, nearest, own)
        if before is not None:
            np.subtract.at(change, before, own)
    return change


def cluster_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2
) -> Clustering:
    """Cluster all vectors of `width` finite components, each turned into the whole number floor(scale * x).

    The vectors whose `seed:key` has the smallest SHA-256 are the first centroids. Each round assigns every
    vector to the nearest centroid (squared distance, ties to the smaller number) and moves each centroid to the
    rounded-down mean of its vectors; centroids without vectors stay. A last assignment follows. Other vectors
    take no part. Repeated rows count as often as they occur; with fewer vectors than `clusters` each starts one.
    """
    spark = rows.sparkSession
    good = rows.where(is_whole(F.col(vector), width)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    starts = good.orderBy(digest, "v").limit(clusters).collect()
    kind = good.schema["id"].dataType.simpleString()
    if not starts:
        return Clustering(spark.createDataFrame([], f"id {kind}, cluster int, distance long").withColumnRenamed("id", key), np.zeros((0, width), np.int64))
    centroids = to_grid(np.array([r.v for r in starts]), scale)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_VALUES // width)
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.slice(at, step)
                points = to_grid(some.column(1).flatten().to_numpy().reshape(len(some), width), scale)
                small = np.abs(points).max() < 2**15
                ids = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column(0))
                data = [points.astype(np.int16 if small else np.int32).tobytes(), b"", b"", b""]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([d], pa.binary()) for d in data)], ["ids", "points", "gaps", "places", "sizes"])

    def unpack(row: dict) -> tuple[np.ndarray, Heaps]:
        size = len(row["points"]) // (len(row["ids"]) * width)
        points = np.frombuffer(row["points"], np.int16 if size == 2 else np.int32).reshape(-1, width).astype(np.int64)
        return points, Heaps(len(centroids), row["gaps"], row["places"], row["sizes"])

    blocks = good.mapInArrow(pack, f"ids array<{kind}>, {STATE}")
    moved = np.zeros(len(centroids))
    totals = np.zeros((len(centroids), width + 1), np.int64)
    for turn in range(rounds):

        def advance(batches: Iterator[pa.RecordBatch], centroids=centroids, moved=moved, first=turn == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1)
                    points, heaps = unpack(row.to_pylist()[0])
                    change = assign(points, heaps, centroids, moved, first)
                    data = [pa.array([d], pa.binary()) for d in heaps.packed()]
                    yield pa.RecordBatch.from_arrays(
                        [row.column("ids"), row.column("points"), *data, pa.array([change.ravel()], pa.list_(pa.int64()))],
                        ["ids", "points", "gaps", "places", "sizes", "change"],
                    )

        blocks = blocks.drop("change").mapInArrow(advance, f"ids array<{kind}>, {STATE}, change array<long>").checkpoint()
        changes = blocks.select(F.posexplode("change").alias("place", "n")).where("n != 0").groupBy("place").agg(F.sum("n").alias("n"))
        for r in changes.collect():
            totals.flat[r.place] += r.n
        sums, counts = totals[:, :-1], totals[:, -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        drift = np.sqrt(((means - centroids).astype(np.float64) ** 2).sum(1)) * (1 + 1e-12)
        others = np.array([np.delete(drift, i).max(initial=0) for i in range(len(drift))])
        centroids, moved = means, moved + drift + others

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                points, heaps = unpack(row.to_pylist()[0])
                assign(points, heaps, centroids, moved, rounds == 0)
                own = heaps.clusters()
                distance = ((points - centroids[own]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), pa.array(own, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    return Clustering(blocks.drop("change").mapInArrow(place, f"`{key}` {kind}, cluster int, distance long"), centroids)
