"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into few segments: with 3 segments and at most 4 differing bits, one segment
differs by one bit at most. So every segment is indexed as it is and with one bit as a wildcard, equal index
entries are joined, and the whole fingerprints are compared. Documents with equal fingerprints enter once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetshift.llm.components import connected_components
from fleetshift.llm.words import text_function

HASH_SEED = 42


def simhash(text: Column, shingle: int = 4) -> Column:
    """A struct whose `bits` is the fingerprint of a text over its `shingle`-word sequences, repeats included.

    A bit is set where over half of the sequences' XXH64 hashes have it. A-Z count as a-z. A text with fewer
    words is one sequence; one without words, or null, has fingerprint 0.
    """

    def fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = ends[shingle - 1 :].tolist() or [len(joined) + 1]
        starts = [0, *ends.tolist()]
        parts = [joined[a : b - 1] for a, b in zip(starts, last)]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, len(parts))
        ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        return int(np.packbits(2 * ones > len(parts)).view(np.int64)[0])

    return text_function("bits long", lambda: lambda texts: {"bits": np.array([fingerprint(t) for t in texts], np.int64)})(text)


def fingerprint_links(prints: DataFrame, bits: str, distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs `left`, `right` of different fingerprints that differ in at most `distance` bits; repeats occur.

    `prints` holds each fingerprint once. `segments` must exceed half of `distance`, else one segment need not
    be within one bit. A wildcard at a bit is looked up by the fingerprints that have 0 there and found under
    those that have 1, so no pair meets in it twice.
    """
    if distance // segments > 1:
        raise ValueError("one segment must differ by one bit at most")
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: F.lit(x - 2**64 if x >= 2**63 else x)
    own = F.col(bits)

    def entry(k: int, key: Column) -> Column:
        return F.struct(F.lit(k).alias("segment"), key.alias("key"))

    index = F.array(*(entry(k, own.bitwiseAND(signed(m))) for k, m in enumerate(masks)))
    wild = F.array(
        *(
            F.when(own.bitwiseAND(signed(1 << i)) == 0, entry(k, own.bitwiseAND(signed(m)).bitwiseOR(signed(1 << i))))
            for k, m in enumerate(masks)
            for i in range(edges[k], edges[k + 1])
        )
    )
    found = prints.select(own.alias("right"), F.inline(index))
    asked = prints.select(own.alias("left"), F.explode(F.concat(index, F.array_compact(wild))).alias("e")).select("left", "e.*")
    near = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance
    asked, found = asked.alias("a"), found.alias("f")
    same = (F.col("a.segment") == F.col("f.segment")) & (F.col("a.key") == F.col("f.key"))
    # Fingerprints with an equal segment would meet both ways round; those that meet at a wildcard do so once.
    once = (F.col("left") < F.col("right")) | (F.col("left").bitwiseAND(F.col("a.key")) != F.col("a.key"))
    return asked.join(found, same & near & once).select("left", "right")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """`key`, `bits` and `component`, the smallest key that links of near fingerprints reach, for every row.

    Keys are whole numbers and not null. Rows with equal texts share a component, as do all without words.
    """
    prints = docs.select(F.col(key), simhash(F.col(text), shingle)["bits"].alias("bits")).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min(key).alias("node")).checkpoint()
    links = fingerprint_links(nodes, "bits", distance)
    named = links.join(nodes.select(F.col("bits").alias("left"), F.col("node").alias("a")), "left").join(
        nodes.select(F.col("bits").alias("right"), F.col("node").alias("b")), "right"
    )
    parts = connected_components(named, "a", "b").withColumnRenamed("component", "_root")
    component = F.least(F.col("node"), F.coalesce("_root", "node")).alias("component")
    return prints.join(nodes.join(parts, "node", "left").select("bits", component), "bits").select(key, "bits", "component")
