"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot k maps the fractional part of k times the golden ratio through the sources'
cumulative shares, so every stretch of the mix holds the sources near their shares. The r-th slot of a
source takes its r-th block: the source's documents are shuffled, repeated as often as its target asks, and
cut into equal blocks of words, one for each of its slots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetshift.llm.running import running_total
from fleetshift.llm.words import WORD_PATTERN

#: 2**31 divided by the golden ratio: multiples of it, modulo 2**31, are the golden-ratio points in whole numbers.
GOLDEN, CIRCLE = 1_327_217_885, 2**31


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split `total` by weight, no share above `most` times its size; the excess goes to the others by weight."""
    shares, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            shares[i] = most * sizes[i] if full else unit * weights[i]
        total -= sum(shares[i] for i in full)
        free = free - full if full else set()
    return shares


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None) -> DataFrame:
    """Key, `source` and `size` in words of each document (null: 0), stored for the passes that mixing needs.

    Keys may be null or repeat; `row` tells the rows apart. It is the column of that name or else a new number.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    own = F.col(row) if row else F.monotonically_increasing_id()
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), own.alias("row")).checkpoint()


def plan_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """A row for each source, by code point and null last: `number`, `source_size` and `target` in words.

    `weights` repeat over the sources; together they take `budget` times all words and none takes more than
    `most` times its own. The list of sources, one sum each, passes through the driver.
    """
    sums = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = [*sorted(s for s in sums if s is not None), *([None] if None in sums else [])]
    sizes = [sums[s] for s in names]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))], budget * sum(sizes), most)
    rows = list(zip(names, range(len(names)), sizes, targets))
    return sized.sparkSession.createDataFrame(rows, "source string, number int, source_size long, target double")


def mix_sources(sized: DataFrame, plan: DataFrame, block_words: int = 2_048, bucket_rows: int = 50_000, seed: int = 0) -> DataFrame:
    """What the mix takes: `key`, `row`, `pass` (from 0), `words` taken in it and `slot`, its place in the mix.

    `sized` comes from `measure`, `plan` from `plan_sources`. Documents are taken whole, but for the last
    one of each source, which ends where the target does. Documents without words are not taken. No table,
    no source and no word give an empty mix.
    """
    spark = sized.sparkSession
    sources = [(r.number, round(r.target)) for r in plan.orderBy("number").collect()]
    total = sum(t for _, t in sources)
    ends = [sum(t for _, t in sources[: i + 1]) / max(total, 1) * CIRCLE for i in range(len(sources))]
    point = F.col("slot") % CIRCLE * GOLDEN % CIRCLE
    # The first slots go to one source each, so that no source, however small, is left out.
    scheduled = F.size(F.filter(F.array(*map(F.lit, ends[:-1])).cast("array<double>"), lambda end: end <= point))
    number = F.when(F.col("slot") < len(sources), F.col("slot")).otherwise(scheduled).cast("int")
    slots = spark.range(len(sources) + math.ceil(total / block_words)).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / 65_536).alias("stretch"), F.lit(1).alias("one")
    )
    ranked = running_total(slots.withColumn("number", number), ["number"], "stretch", ["slot"], "one", "rank")
    dealt = slots.select(number.alias("number")).groupBy("number").agg(F.count("*").alias("slots"))

    # Rows without a key are told apart by number, so that they spread over the buckets as well.
    known = F.when(F.col("key").isNull(), F.col("row"))
    order = F.xxhash64(F.lit(seed), F.col("key"), known)
    buckets = max(1, math.ceil(sized.count() / bucket_rows))
    worded = sized.where("size > 0").join(plan, sized["source"].eqNullSafe(plan["source"])).select("key", "row", "size", "number", "source_size", F.round("target").cast("long").alias("target"))
    shuffled = worded.withColumns({"order": order, "bucket": F.pmod(F.xxhash64("key", known, F.lit("bucket")), F.lit(buckets))})
    placed = running_total(shuffled, ["number"], "bucket", ["order", "key", "row"], "size", "start").where("start < target")
    passes = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("target") - 1 - F.col("start")) / F.col("source_size"))))
    taken = (
        placed.join(dealt, "number")
        .select("key", "row", "number", "size", "target", "slots", "start", "source_size", passes.alias("pass"))
        .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("words", F.least("size", F.col("target") - F.col("from")))
        .withColumn("rank", F.least(F.floor(F.col("from") / F.col("target") * F.col("slots")), F.col("slots") - 1))
    )
    return taken.join(ranked.select("number", "rank", "slot"), ["number", "rank"]).select("key", "row", "pass", "words", "slot")


def mixed_texts(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text", by: str = "key", whole: bool = False) -> DataFrame:
    """The documents of the mix with all their columns, in slot order, repeated as the mix repeats them.

    `key` tells the documents apart: it holds what `mix` has as `by`, its `key` or its `row`.

    A document that is taken in part keeps its first words, joined by single spaces, or all of its text if
    `whole`; sources then exceed their targets by less than a document.
    """
    full = F.col("row")[text]
    words = F.regexp_extract_all(full, F.lit(WORD_PATTERN), F.lit(0))
    part = F.regexp_count(full, F.lit(WORD_PATTERN)) > F.col("words")
    cut = full if whole else F.when(part, F.array_join(F.slice(words, 1, F.col("words").cast("int")), " ")).otherwise(full)
    joined = docs.select(F.struct("*").alias("row"), F.col(key).alias("key")).join(mix.select(F.col(by).alias("key"), "words", "slot"), "key")
    ordered = joined.repartitionByRange("slot", "key").sortWithinPartitions("slot", "key")
    return ordered.select(*(cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
