"""What the text operators share: words, batches of whole texts, counts over a corpus, bounded samples."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space. bytes.split() cuts at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)
#: Texts are worked on in slices of about this many characters, so that memory does not follow a batch's size.
SLICE_CHARS = 2_000_000


def text_slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Lists of whole texts of about `chars` characters; a null is the empty text. Gives one list at least."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text if isinstance(text, str) else "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    yield held


def text_function(returns: str, prepare: Callable[[], Callable[[list[str]], dict]]) -> Callable[[Column], Column]:
    """A column function from a text to a struct of type `returns`.

    `prepare` runs once in each task and gives a function from a list of texts to the struct's columns.
    Spark treats the result as non-deterministic, so that a later filter never runs it a second time.
    """

    @F.pandas_udf(returns)
    def over_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = prepare()
        for batch in batches:
            # Results go out slice by slice, so that those of a whole batch are never held together.
            yield from (pd.DataFrame(work(texts)) for texts in text_slices(batch) if texts)

    return over_texts.asNondeterministic()


class WordMemo:
    """Columns of values for words, computed once for each word while at most about `limit` words are held.

    With `keep`, words that were asked for again stay when the others go, while they are at most half of the limit.
    """

    def __init__(self, compute: Callable[[list], tuple[np.ndarray, ...]], limit: int = 300_000, keep: bool = False):
        self.compute, self.limit, self.keep = compute, limit, keep
        self.index: defaultdict = defaultdict()
        self.columns: tuple[np.ndarray, ...] = ()
        self.uses = np.zeros(0, np.int64)
        self._forget()

    def _forget(self) -> None:
        again = np.flatnonzero(self.uses > 1)
        if len(again) > self.limit // 2:
            again = again[:0]
        words = list(self.index) if len(again) else []
        self.index = defaultdict(None, {words[i]: row for row, i in enumerate(again.tolist())})
        self.index.default_factory = self.index.__len__
        self.columns = tuple(c[again] for c in self.columns) if len(again) else ()
        self.uses = np.zeros(len(again), np.int64)

    def rows(self, words: list) -> np.ndarray:
        """The row in `columns` of each word. Rows hold until the next call."""
        if len(self.index) > self.limit:
            self._forget()
        known = len(self.index)
        rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > known:
            new = self.compute(list(islice(self.index, known, None)))
            self.columns = tuple(np.concatenate(x) for x in zip(self.columns, new)) if known else tuple(new)
        if self.keep:
            uses = np.bincount(rows, minlength=len(self.index))
            uses[: len(self.uses)] += self.uses
            self.uses = uses
        return rows


def count_words(docs: DataFrame, text: str, by: str | None = None, lower: bool = False, chars: int = 10_000_000) -> DataFrame:
    """How often each word occurs in all texts: columns word, n and, with `by`, that column as `label`.

    Tasks add up their own words first, over texts of about `chars` characters at a time, so a frequent word costs
    the shuffle a few rows for each task, not one for each occurrence. `lower` puts A-Z in lower case.
    """

    def counted_words(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        label, texts = pa.Table.from_batches(held).combine_chunks().columns
        cut = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = pa.table({"label": label.take(pc.list_parent_indices(cut)), "word": pc.list_flatten(cut)})
        found = words.filter(pc.field("word") != "").group_by(["label", "word"], use_threads=False).aggregate([([], "count_all")])
        return pa.RecordBatch.from_arrays([found[c].combine_chunks() for c in ("label", "word", "count_all")], ["label", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                done = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, done + chars - size)) + 1, len(ends))
                held.append(batch.slice(start, stop - start))
                size, start = size + int(ends[stop - 1] - done), stop
                if size >= chars:
                    yield counted_words(held)
                    held, size = [], 0
        if held:
            yield counted_words(held)

    label = F.col(by).cast("string") if by else F.lit(None).cast("string")
    counted = docs.select(label.alias("label"), F.col(text).alias("text")).mapInArrow(count, "label string, word string, n long")
    keys = ["label", "word"] if by else ["word"]
    return counted.groupBy(*keys).agg(F.sum("n").alias("n"))


def sample_by_label(rows: DataFrame, label: str, key: str, each: int) -> DataFrame:
    """About `each` rows of every label (all, where there are fewer), chosen by a hash of `key`.

    The labels and their counts come to the driver: labels are a short list of classes.
    """
    shares = {r[0]: each / r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not shares:
        return rows.limit(0)
    share = F.coalesce(*(F.when(F.col(label) == F.lit(k), F.lit(float(v))) for k, v in shares.items()))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003)


def number_rows(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows, stored with a number that no other row has, and the name of its column."""
    name = "row_number"
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return rows.withColumn(name, F.monotonically_increasing_id()).checkpoint(), name


def row_digest(rows: DataFrame) -> Column:
    """128 bits from all values of a row. Equal rows share them; unlike a number, they need no stored copy of the rows."""
    values = [F.col(f"`{c}`") for c in rows.columns]
    return F.struct(*(F.xxhash64(F.lit(seed), *values, *(v.isNull() for v in values)).alias(f"part{seed}") for seed in (1, 2)))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: the CRC-32 of the key's text decides, so reruns agree."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold
