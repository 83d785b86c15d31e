"""Uniform shuffle of a corpus into shards whose row counts differ by one at most.

Rows lie in many small partitions. How many rows each partition sends to each shard is drawn beforehand
from the multivariate hypergeometric law, which is how a uniform shuffle would split them. Each partition
then orders its rows at random and deals them out by these counts; each shard orders what arrives at random
again. Every order of all rows is equally likely, shard sizes are exact, and reruns agree.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetshift.llm.running import running_total


def draw_without_replacement(rng: random.Random, marked: int, others: int, drawn: int) -> int:
    """How many marked items are among `drawn` items taken from marked + others: one hypergeometric draw.

    Values are tried outwards from the likeliest, so the work follows the spread and not the counts.
    """
    low, high = max(0, drawn - others), min(marked, drawn)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (marked + others + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(choose(marked, mode) + choose(others, drawn - mode) - choose(marked + others, drawn))
    left = rng.random() - up
    above = below = mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (marked - above) * (drawn - above) / ((above + 1) * (others - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (others - drawn + below) / ((marked - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return mode


def communication_matrix(counts: Sequence[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard: row sums are `counts`, column sums differ by one at most."""
    rng = random.Random(seed)
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in counts:
        sent, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            sent.append(draw_without_replacement(rng, room[s], rest, count - sum(sent)))
        room = [a - b for a, b in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0, partition_rows: int = 50_000) -> DataFrame:
    """Add `shard` (from 0) and `slot`, the row's place in its shard (gapless from 0).

    `key` should tell rows apart: it seeds the random orders. Rows with equal or null keys are all kept, in
    any order among themselves. Columns named `shard` or `slot` are replaced. An empty table gives an empty one. `rows` is read three times: pass few
    columns and join the rest on the key, or use `write_shards`.
    """
    parts = max(1, math.ceil(rows.count() / partition_rows))
    hashed = lambda use: F.xxhash64(F.lit(f"{seed} {use}"), "key")
    kept = rows.drop("shard", "slot")
    dealt = kept.select(F.struct("*").alias("row"), F.col(key).alias("key")).withColumn("_part", F.pmod(hashed("partition"), F.lit(parts)))
    counts = dict(dealt.groupBy("_part").count().collect())
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    ends = [(p, [sum(sent[: s + 1]) for s in range(shards)]) for p, sent in enumerate(matrix)]
    sent = rows.sparkSession.createDataFrame(ends, "_part long, _ends array<long>")
    local = Window.partitionBy("_part").orderBy(hashed("send"), "key")
    exchanged = (
        dealt.withColumn("_rank", F.row_number().over(local))
        .join(sent, "_part")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .drop("_part", "_rank", "_ends")
        .withColumns({"_bucket": F.pmod(hashed("arrive"), F.lit(parts)), "_order": hashed("permute"), "_one": F.lit(1)})
    )
    placed = running_total(exchanged, ["shard"], "_bucket", ["_order", "key"], "_one", "slot")
    return placed.select("row.*", "shard", "slot")


def write_shards(rows: DataFrame, placed: DataFrame, key: str, path: str, shard_files: int = 1) -> None:
    """Write whole rows to one folder for each shard, in slot order within each of `shard_files` files."""
    spread = F.pmod(F.col("slot"), F.lit(shard_files))
    whole = rows.join(placed.select(key, "shard", "slot"), key)
    whole.repartition("shard", spread).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
