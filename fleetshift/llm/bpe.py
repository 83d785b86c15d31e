"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic transducer: an automaton
that shares equal prefixes and suffixes and whose outputs add up to the word's number, which gives its ids.
Executors map its table into memory. Words outside the lexicon are merged exactly, so the lexicon decides
only the speed. Results equal those of the `tokenizers` library for the same vocabulary file, the strings of
special tokens included. A null text has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.llm.words import WordMemo, count_words, text_slices
from fleetshift.sources.storage import shared_dir

#: How byte-level vocabularies cut text into words before merging, and the same for texts of ASCII only.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_WORDS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\x09-\x0D\x20A-Za-z0-9]+|[\x09-\x0D\x20]+(?![^\x09-\x0D\x20])|[\x09-\x0D\x20]+"
)
ID = np.dtype(np.int32)
LONGEST = 48  # bytes of a word in the lexicon
MERGED_TOGETHER = 64  # bytes of a word that is merged along with others of its length


def split_words(text: str) -> list[str]:
    return (ASCII_WORDS if text.isascii() else WORDS).findall(text)


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file in the `tokenizers` format."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        # Printable bytes stand for themselves in the file; the others are numbered from U+0100.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        sign = {b: chr(b) for b in plain}
        sign |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in sign)}
        byte = {c: b for b, c in sign.items()}
        self.byte_ids = np.array([ids[sign[b]] for b in range(256)])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in t) for t, i in ids.items() if i not in self.special.values()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        pairs = (p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)}
        left, right, merged = np.array(merges, np.int64).T
        order = np.argsort(left << 32 | right)
        self._pairs, self._order, self._merged = (left << 32 | right)[order], order, merged

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The packed ids of each word: the earliest merge of the file goes first, leftmost first among equals."""
        out = np.empty(len(words), object)
        for at, letters in by_length(words, MERGED_TOGETHER):
            ids = self.byte_ids[letters]
            ranks = self._rank(ids[:, :-1], ids[:, 1:])
            while len(at):
                # Every word left has the same number of ids, as each pass merges one pair of each.
                best = ranks.min(1, initial=len(self._merged))
                live = best < len(self._merged)
                out[at[~live]] = pack(ids[~live])
                at, ids, ranks, best = at[live], ids[live], ranks[live], best[live]
                if not len(at):
                    break
                row, spot, width = np.arange(len(at)), ranks.argmin(1), ids.shape[1]
                ids[row, spot] = self._merged[best]
                ids = ids[np.arange(width) != spot[:, None] + 1].reshape(len(at), width - 1)
                ranks = ranks[np.arange(width - 1) != spot[:, None]].reshape(len(at), width - 2)
                for near in (spot - 1, spot):
                    r = row[(near >= 0) & (near < width - 2)]
                    ranks[r, near[r]] = self._rank(ids[r, near[r]], ids[r, near[r] + 1])
        for i, word in enumerate(words):
            if len(word) > MERGED_TOGETHER:
                out[i] = self._merge_long(word)
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, the number of merges where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._order[at], len(self._merged))

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one long word, merging all places of the best pair in each pass."""
        ids = [int(self.byte_ids[b]) for b in word]
        while found := [x for x in map(self.ranks.get, zip(ids, ids[1:])) if x]:
            best = min(found)
            out, i = [], 0
            while i < len(ids):
                fits = i + 1 < len(ids) and self.ranks.get((ids[i], ids[i + 1])) == best
                out.append(best[1] if fits else ids[i])
                i += 1 + fits
            ids = out
        return np.array(ids, ID).tobytes()


def by_length(words: list[bytes], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of up to `most` bytes, one length at a time: their positions and a matrix of their bytes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[(lengths > 0) & (lengths <= most)]):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(len(at), length)


def pack(rows: np.ndarray) -> np.ndarray:
    """Each row of ids as bytes, which take a fraction of the memory of a tuple."""
    data, step = rows.astype(ID).tobytes(), rows.shape[1] * ID.itemsize
    return np.fromiter((data[i : i + step] for i in range(0, len(data), step)), object, len(rows))


class Lexicon:
    """Words and their ids. `table` holds, for each state and byte code, the next state and the output."""

    def __init__(self, words: Iterable[bytes], vocabulary: Vocabulary):
        self.words = sorted({w for w in words if 0 < len(w) <= LONGEST})
        self.codes = np.zeros(256, np.int64)
        used = sorted({b for w in self.words for b in w})
        self.codes[used] = np.arange(1, len(used) + 1)
        states: dict[tuple, int] = {(): 0}  # equal endings meet in one state; state 0 is the dead end

        def state(low: int, high: int, depth: int) -> int:
            """The state after `depth` bytes of words[low:high], which agree so far."""
            final, edges, at = len(self.words[low]) == depth, [], low
            at += final
            while at < high:
                end = at + 1
                while end < high and self.words[end][depth] == self.words[at][depth]:
                    end += 1
                edges.append((self.words[at][depth], state(at, end, depth + 1), at - low))
                at = end
            return states.setdefault((final, *edges), len(states))

        self.start = state(0, len(self.words), 0) if self.words else 0
        self.table = np.zeros((2, len(states), len(used) + 1), np.int32)
        self.final = np.zeros(len(states), bool)
        for (final, *edges), number in list(states.items())[1:]:
            self.final[number] = final
            for byte, to, output in edges:
                self.table[:, number, self.codes[byte]] = to, output
        self.ids = vocabulary.merge(self.words)
        del self.words

    def find(self, words: list[bytes]) -> np.ndarray:
        """The ids of each word, None where the lexicon lacks it."""
        out = np.full(len(words), None, object)
        for at, letters in by_length(words, LONGEST):
            letters = self.codes[letters]
            node, number = np.full(len(at), self.start), np.zeros(len(at), np.int64)
            for j in range(letters.shape[1]):
                number += self.table[1][node, letters[:, j]]
                node = self.table[0][node, letters[:, j]]
            good = self.final[node]
            out[at[good]] = self.ids[number[good]]
        return out


class Codec:
    """Encodes and decodes whole texts. A vocabulary and a lexicon travel to the tasks, the table as a file."""

    def __init__(self, spark: SparkSession, vocabulary_file: str, frequent: Iterable[str] = ()):
        with open(vocabulary_file, encoding="utf-8") as f:
            vocabulary = Vocabulary(f.read())
        pieces = {p.encode() for w in frequent for p in chain(split_words(w), split_words(" " + w))}
        lexicon = Lexicon(pieces, vocabulary)
        self._file, self._shape = _share(spark, lexicon.table.tobytes()), lexicon.table.shape
        lexicon.table = None
        self._parts = spark.sparkContext.broadcast((vocabulary, lexicon))

    def encode(self, text: Column) -> Column:
        """The token ids of a text."""
        start = self._encoder()

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(start(), batches)

        return encode.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids, special tokens included. Bytes that form no character become U+FFFD."""
        parts = self._parts

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield decoded(batch, parts.value[0])

        return decode.asNondeterministic()(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of a text's token `ids` and the `text` they decode to, with one copy of the vocabulary in each task."""
        start, parts = self._encoder(), self._parts

        @F.arrow_udf("ids array<int>, text string")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = start()
            for batch in batches:
                ids = encode(batch)
                yield pa.StructArray.from_arrays([ids, decoded(ids, parts.value[0])], ["ids", "text"])

        return both.asNondeterministic()(text)

    def _encoder(self) -> Callable[[], Callable[[pa.Array], pa.ListArray]]:
        """What a task calls once to get the function from texts to ids."""
        parts, name, shape = self._parts, self._file, self._shape

        def start() -> Callable[[pa.Array], pa.ListArray]:
            vocabulary, lexicon = parts.value
            lexicon.table = np.memmap(SparkFiles.get(name), np.int32, "r", shape=shape)
            special = vocabulary.special
            cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

            def ids_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
                data = [w.encode() for w in words]
                ids = lexicon.find(data)
                unseen = [i for i, found in enumerate(ids) if found is None]
                ids[unseen] = vocabulary.merge([data[i] for i in unseen])
                for i, word in enumerate(words):
                    if word in special:
                        ids[i] = np.array([special[word]], ID).tobytes()
                return ids, np.fromiter(map(len, ids), np.int64, len(ids)) // ID.itemsize

            memo = WordMemo(ids_of, keep=True)

            def words_of(text: str) -> list:
                if not any(s in text for s in special):
                    return split_words(text)
                return [w for p in cut.split(text) for w in ([p] if p in special else split_words(p))]

            def encode(batch: pa.Array) -> pa.ListArray:
                ids, counts = [], []
                for texts in text_slices(x.as_py() for x in batch):
                    words = [words_of(t) for t in texts]
                    rows = memo.rows([w for ws in words for w in ws])
                    if len(rows):
                        ids.append(np.frombuffer(b"".join(memo.columns[0][rows]), ID))
                        before = np.cumsum([0, *memo.columns[1][rows]])
                    else:
                        before = np.zeros(1, np.int64)
                    counts.append(np.diff(before[np.cumsum([0, *map(len, words)])]))
                ends = np.cumsum(np.concatenate([[0], *counts]))[: len(batch) + 1]
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, ID), *ids])))

            return encode

        return start


def decoded(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids, joined a few hundred lists at a time."""
    texts = [pa.array([], pa.string())]
    for i in range(0, len(ids), 512):
        part = ids[i : i + 512]
        tokens = vocabulary.tokens.take(part.flatten())
        if tokens.null_count:
            raise KeyError("the vocabulary lacks a token id")
        # The tokens lie one after another, so a text is what lies between its first and its last.
        _, starts, data = tokens.buffers()
        ends = np.cumsum([0, *pc.list_value_length(part).fill_null(0).to_pylist()])
        starts = np.frombuffer(starts, np.int32, len(tokens) + 1)[ends] if len(tokens) else np.zeros(len(part) + 1, np.int32)
        joined = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts), data])
        try:
            texts.append(joined.cast(pa.string()))
        except pa.ArrowInvalid:
            texts.append(pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string()))
    return pa.concat_arrays(texts)


def _share(spark: SparkSession, data: bytes) -> str:
    """Put a file into the shared checkpoint folder and have Spark give every executor a copy; its name."""
    context = spark.sparkContext
    name = f"lexicon-{hashlib.sha256(data).hexdigest()[:24]}.bin"
    path = context._jvm.org.apache.hadoop.fs.Path(shared_dir(spark), name)
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, True)
    out.write(data)
    out.close()
    context.addFile(path.toString())
    return name


def frequent_words(docs: DataFrame, text: str = "text", every: int = 2_000_000) -> list[str]:
    """Words that occur at least once in `every` characters of all texts together.

    With the space after it a word takes two characters or more, so there are at most every / 2 such words.
    """
    characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    return [r.word for r in count_words(docs, text).where(F.col("n") * every >= characters).select("word").collect()]
