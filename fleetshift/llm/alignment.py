"""Alignment of the tokens of two public tokenizers over a corpus.

A byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut the same bytes at different places. Where
tokens of both end, a group ends; the tokens of a group are linked. How many documents of the corpus hold a pair
of linked tokens tells the usual partners of a token from chance ones.

The first pass collects the pairs. Different pairs get a minimal perfect hash, so that their counts are dense
vectors without keys, which tasks fill and Spark adds up in a tree. The second pass aligns the documents again
and looks the counts up; the key stored at each place is verified.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetshift.llm.perfect_hash import PerfectHash
from fleetshift.llm.words import WordMemo, text_function, text_slices

SPACES = r"\x09-\x0D \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: A chunk is white space and what follows it. A new one starts at each space or line feed after another character.
CHUNK = re.compile(rf"[{SPACES}]*[^{SPACES}]+(?:(?![ \n])[{SPACES}]+[^{SPACES}]*)*|[{SPACES}]+")
ACROSS = re.compile(rf"[^{SPACES}▁][▁\n]")
BYTE = re.compile("<0x([0-9A-F]{2})>")
SIGNS = ",|;"  # between tokens, between the sides of a group, after a group
TOGETHER = 50_000  # chunks aligned at once
LINE = 65_536  # counts in one row of a dense vector
FIGURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Aligner:
    """Cuts texts into chunks that neither vocabulary has tokens across, and aligns the tokens of each chunk."""

    def __init__(self, bytes_model: str, pieces_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(bytes_model), SentencePieceProcessor(model_proto=pieces_model)
        self.a.encode_special_tokens = True
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(byte.get(c, 0) for c in t) for t, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(self.a.get_vocab_size())])
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        self.whole = any(ACROSS.search(p) for p in pieces)

    @cached_property
    def names(self) -> np.ndarray:
        """Every id followed by each of the signs."""
        return np.array([f"{i}{sign}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for sign in SIGNS], object)

    def chunks(self, text: str) -> list[str]:
        """The chunks of a space and the text; none of an empty text."""
        if not text:
            return []
        return [" " + text] if self.whole else CHUNK.findall(" " + text)

    def align(self, chunks: list[str], named: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Five numbers for each chunk: A tokens, B tokens, groups, links and whether its bytes agree; the groups of
        each as text (if `named`); and its different links: rows of chunk, in order, of `a << 32 | b`, and of how often
        it occurs. A link may be listed again."""
        numbers, groups, links = np.zeros((5, len(chunks)), np.int64), np.full(len(chunks), "", object), [np.zeros((3, 0), np.int64)]
        plain = np.array([i for i, c in enumerate(chunks) if "▁" not in c], np.int64)  # B reads ▁ as a space
        parts = np.array_split(plain, len(plain) // TOGETHER + 1)
        while parts:
            at = parts.pop()
            found = self._align([chunks[i] for i in at], named) if len(at) else None
            if found:
                numbers[:4, at], numbers[4, at], groups[at] = found[0], 1, found[1]
                links.append(np.stack([at[found[2]], *found[3:]]))
            elif len(at) > 1:
                parts += np.array_split(at, 2)
        every = np.concatenate(links, axis=1)
        return numbers, groups, every[:, np.argsort(every[0], kind="stable")]

    def _align(self, chunks: list[str], named: bool) -> tuple[np.ndarray, ...] | None:
        """The numbers, groups and rows of links of `align`, or nothing where the bytes of some chunk do not come back."""
        data = [c.encode() for c in chunks]
        # Many chunks make one text: tokens never cross them, unless one that ends in white space meets the next.
        texts, first = [], 0
        for i, chunk in enumerate(chunks, 1):
            if i - first == 1_000 or i == len(chunks) or chunk[-1].isspace():
                texts.append("x" + "".join(chunks[first:i]))
                first = i
        coded = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)], self.b.encode(texts, num_threads=1)
        sides = []
        for ids, sizes, lead in zip(coded, (self.a_sizes, self.b_sizes), (1, 2)):  # B puts a space before the x
            own = [np.array(x, np.int64) for x in ids]
            sides.append(np.concatenate([x[np.cumsum(sizes[x]) > lead] for x in own]))
        a, b = sides
        if not b"".join(map(self.a_bytes.__getitem__, a.tolist())) == b"".join(map(self.b_bytes.__getitem__, b.tolist())) == b"".join(data):
            return None
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        chunk = np.searchsorted(np.cumsum([*map(len, data)]), ends)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_times, b_times = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        total = lambda values: np.bincount(chunk, values, len(chunks)).astype(np.int64)
        numbers = np.stack([total(a_times), total(b_times), total(None), total(a_times * b_times)])

        # Every different A token of a group with every different B token of it.
        (x, left, n), (y, right, m) = (_different(g, ids) for g, ids in ((a_group, a), (b_group, b)))
        partners = np.bincount(y, minlength=len(ends))
        reach = partners[x]
        other = _spans((np.cumsum(partners) - partners)[x], reach)
        pairs, times = np.repeat(left, reach) << 32 | right[other], np.repeat(n, reach) * m[other]
        links = chunk[np.repeat(x, reach)], pairs, times
        if not named:
            return numbers, "", *links

        # Ids in the order of groups, A before B, each with the sign that follows it.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        last = [np.diff(g, append=-1) != 0 for g in (a_group, b_group)]
        signs = np.concatenate([np.where(last[0], SIGNS.index("|"), 0), np.where(last[1], SIGNS.index(";"), 0)])
        names = self.names[(np.concatenate([a, b]) * len(SIGNS) + signs)[order]].tolist()
        places = np.cumsum([0, *(numbers[0] + numbers[1])]).tolist()
        return numbers, ["".join(names[start:stop]) for start, stop in zip(places, places[1:])], *links


def _different(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, in the order of groups, and how often each occurs there."""
    found, times = np.unique(groups << 32 | ids, return_counts=True)
    return found >> 32, found & (1 << 32) - 1, times


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all spans, one span after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _once(values: np.ndarray) -> np.ndarray:
    """The different values in order, by sorting, which is faster than `np.unique` on long arrays of numbers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class Counts:
    """How many documents hold each linked pair of one segment of all pairs, indexed by a perfect hash."""

    def __init__(self, index: PerfectHash, keys: np.ndarray, counts: np.ndarray):
        self.index, self.keys, self.counts = index, keys, counts

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs that are not in this segment."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64)
        places = self.index.places(pairs)
        return np.where((places >= 0) & (self.keys[places] == pairs), self.counts[places], 0)


def collect_pairs(docs: DataFrame, text: str, aligner: Callable[[], Aligner], flush: int = 2_000_000) -> DataFrame:
    """`pair` and `n`: in how many documents of a task it is linked. A task may give a pair more than once."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner()
        links, pairs, counts, held = (np.zeros(0, np.int64),) * 3 + ([],)

        def list_links(chunks: list[str]) -> tuple[np.ndarray, ...]:
            """Whether the bytes of each chunk agree, and where in `links` its own begin and how many they are."""
            nonlocal links
            numbers, _, (chunk, found, _) = own.align(chunks, named=False)
            if memo.columns:  # the links of forgotten chunks go
                agree, starts, sizes = memo.columns
                links = links[_spans(starts, sizes)]
                memo.columns = agree, np.cumsum(sizes) - sizes, sizes
            else:
                links = links[:0]
            sizes = np.bincount(chunk, minlength=len(chunks))
            starts = len(links) + np.cumsum(sizes) - sizes
            links = np.concatenate([links, found])
            return numbers[4], starts, sizes

        memo = WordMemo(list_links, keep=True)

        def add_up() -> None:
            nonlocal pairs, counts, held
            every, weights = (np.concatenate(x) for x in zip((pairs, counts), *held))
            order = np.argsort(every, kind="stable")
            every, weights = every[order], weights[order]
            first = np.flatnonzero(np.diff(every, prepend=-1))
            pairs, counts, held = every[first], np.add.reduceat(weights, first) if len(first) else weights, []

        for batch in batches:
            for texts in text_slices(batch.column(0).to_pylist()):
                chunks = [own.chunks(t) for t in texts]
                rows = memo.rows([*chain.from_iterable(chunks)])
                if not len(rows):
                    continue
                agree, starts, sizes = memo.columns
                of = np.repeat(np.arange(len(texts)), [*map(len, chunks)])
                whole = np.bincount(of, agree[rows] == 0, len(texts)) == 0
                used = _once((of << 32 | rows)[whole[of]])
                of, rows = used >> 32, used & (1 << 32) - 1
                different, place = np.unique(links[_spans(starts[rows], sizes[rows])], return_inverse=True)
                once = _once(place << 32 | np.repeat(of, sizes[rows]))  # a text counts a pair once
                held.append((different, np.bincount(once >> 32, minlength=len(different))))
                if sum(len(h[0]) for h in held) > flush:
                    add_up()
                if len(pairs) > flush:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        add_up()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return docs.select(text).mapInArrow(collect, "pair long, n long")


def count_segment(seen: DataFrame, most: int) -> Counts:
    """Corpus-wide counts of all pairs in `seen`, `most` different ones at most, by dense vectors added up in a tree."""
    spark = seen.sparkSession
    keys = seen.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64)
    if len(keys) > most:
        raise ValueError(f"{len(keys)} pairs in a segment made for {most}")
    index = PerfectHash(keys)
    sent = spark.sparkContext.broadcast(index)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        lines = -(-index.size // LINE)
        dense = np.zeros(lines * LINE)
        for batch in batches:
            np.add.at(dense, index.places(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        if dense.any():
            for line in range(lines):
                own = pa.array([dense[line * LINE : (line + 1) * LINE]], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array([line], pa.int32()), own], ["line", "counts"])

    # No more vectors than there are rows to fill them.
    vectors = max(1, min(seen.count() // max(1, len(keys)), 2_048))
    filled = seen.select("pair", "n").coalesce(vectors).mapInArrow(fill, "line int, counts array<double>")
    branches = filled.select("line", F.pmod(F.spark_partition_id(), F.lit(32)).alias("branch"), array_to_vector("counts").alias("v"))
    joined = branches.groupBy("line", "branch").agg(Summarizer.sum(F.col("v")).alias("v")).groupBy("line").agg(Summarizer.sum(F.col("v")).alias("v"))
    counts = np.zeros((-(-index.size // LINE), LINE), np.int64)
    for r in joined.select("line", vector_to_array("v").alias("v")).toLocalIterator():
        counts[r.line] = np.rint(r.v)  # the summarizer multiplies means, so whole sums may come out a little below
    stored = np.empty(len(keys), np.int64)
    stored[index.places(keys)] = keys
    return Counts(index, stored, counts.ravel()[: len(keys)])


def align_texts(docs: DataFrame, bytes_file: str, pieces_file: str, text: str = "text", name: str = "alignment", held: int = 4_000_000) -> DataFrame:
    """The rows of `docs` with `name`, a struct of FIGURES for the whole text.

    `groups` lists the groups as `a1,a2|b1;a3|b2`, by ids. `n_best` counts links whose pair no other pair of the
    same A token exceeds in documents, `count_sum` adds up the pairs' documents over all links. Strings of
    special tokens are plain text. Null and empty texts, and texts that a vocabulary does not give back byte for
    byte, have zeros and no groups, and add nothing to the counts. Rows may repeat; each counts as a document. A column
    called `name` is replaced.

    Tasks hold the counts of about `held` pairs. A corpus with more is looked up a segment at a time, its rows
    stored in between.
    """
    spark = docs.sparkSession
    with open(bytes_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    aligner = lambda: Aligner(*models.value)
    seen = collect_pairs(docs, text, aligner).checkpoint()
    different = seen.select("pair").distinct().count()
    segments = -(-different // held) or 1
    top, tables = np.zeros(0, np.int64), []
    for segment in range(segments):
        own = seen.where(F.pmod(F.xxhash64("pair"), F.lit(segments)) == segment) if segments > 1 else seen
        table = count_segment(own, 2 * held)
        ids = table.keys >> 32
        if len(ids):
            top = np.concatenate([top, np.zeros(max(0, ids.max() + 1 - len(top)), np.int64)])
            np.maximum.at(top, ids, table.counts)
        tables.append(spark.sparkContext.broadcast(table))
    highest = spark.sparkContext.broadcast(top)  # one number for each token of A
    for segment, table in enumerate(tables):

        def prepare(table=table, highest=highest) -> Callable[[list[str]], dict]:
            own, counts, top = aligner(), table.value, highest.value

            def look_up(chunks: list[str]) -> tuple[np.ndarray, ...]:
                numbers, groups, (chunk, pairs, often) = own.align(chunks)
                found = counts.of(pairs)
                best = often * ((found > 0) & (found == top[np.minimum(pairs >> 32, len(top) - 1)])) if len(top) else 0 * often
                sums = [np.bincount(chunk, x, len(chunks)).astype(np.int64) for x in (best, often * found)]
                return (*numbers, *sums, groups)

            memo = WordMemo(look_up, keep=True)

            def align(texts: list[str]) -> dict:
                chunks = [own.chunks(t) for t in texts]
                rows = memo.rows([*chain.from_iterable(chunks)])
                ends = np.cumsum([0, *map(len, chunks)])
                if not len(rows):
                    return {n: [0] * len(texts) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")} | {"groups": [""] * len(texts)}
                n_a, n_b, n_groups, n_links, same, n_best, count_sum = (
                    np.diff(np.cumsum(c[rows])[ends[1:] - 1] * (ends[1:] > 0), prepend=0) for c in memo.columns[:7]
                )
                good = same == np.diff(ends)
                figures = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "n_best": n_best, "count_sum": count_sum}
                groups = ["".join(memo.columns[7][rows[a:b]])[:-1] if g else "" for a, b, g in zip(ends, ends[1:], good)]
                return {n: np.where(good, x, 0) for n, x in figures.items()} | {"groups": groups}

            return align

        found = text_function(FIGURES, prepare)(F.col(text))
        if segment == 0:
            docs = docs.withColumn(name, found)
        else:
            further = f"{name} of a further segment"
            docs = docs.checkpoint().withColumn(further, found)
            for figure in ("n_best", "count_sum"):
                docs = docs.withColumn(name, F.col(name).withField(figure, F.col(name)[figure] + F.col(further)[figure]))
            docs = docs.drop(further)
    return docs
