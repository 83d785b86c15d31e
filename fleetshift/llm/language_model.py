"""Language-model scores from a log-bilinear neural model with exactly normalised probabilities.

The model predicts a token from the two before it: their vectors, each scaled for its place, add up to a
prediction that is compared with every output vector. As the score is a sum of one part for each context word,
the normaliser of every pair of context words comes from one matrix product.

Texts are split into words once and stored as word numbers, from which the model is trained and then applied.
Training is noise-contrastive estimation in numpy over all training texts. A hash deals the texts into parts of
a fixed number of tokens, whatever the files and the cluster look like. In each round every part goes on from
the same weights, and Spark averages them for the next round.

The model knows the most frequent words. All others share one class, within which a word's probability follows
its count in the training texts. Counts of all words are kept: frequent ones travel to the tasks, the others
are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetshift.llm.words import WordMemo, count_words, text_slices

END, RARE = 0, 1  # token numbers; END also stands before a text
END_WORD = b"\n"  # stands for the end of a text among its words, which hold no white space
BATCH, NOISE = 4_096, 32  # tokens trained together, and the noise words they are told from
SLICE = 64 * BATCH  # tokens that are shuffled together
MOST_TASKS = 10_000  # further parts share tasks
STORED = np.dtype("<u2")  # how word numbers are stored


@dataclass
class LogBilinear:
    """Context vectors `context`, output vectors `output`, `bias`, and scales `near` and `far` of the places."""

    weights: np.ndarray
    words: int
    width: int

    def __post_init__(self):
        vectors = self.words * self.width
        context, output, self.bias, self.near, self.far = np.split(self.weights, np.cumsum([vectors, vectors, self.words, self.width]))
        self.context, self.output = context.reshape(-1, self.width), output.reshape(-1, self.width)

    @classmethod
    def start(cls, shares: np.ndarray, width: int) -> LogBilinear:
        vectors = np.random.default_rng(0).normal(0, 0.1, 2 * len(shares) * width)
        return cls(np.concatenate([vectors, np.log(shares), np.ones(width), np.full(width, 0.5)]), len(shares), width)

    def train(self, tokens: np.ndarray, shares: np.ndarray, memory: LogBilinear, rng: np.random.Generator, rate: float) -> None:
        """One pass over columns of (word before last, last word, word), telling words from words drawn by `shares`.

        Sums over a batch are in single precision, the weights in double.
        """
        size, width = self.words, self.width
        places, odds = np.arange(width), np.log(NOISE * shares)
        step = LogBilinear(np.zeros_like(self.weights), size, width)

        def add(at: np.ndarray, by: np.ndarray) -> np.ndarray:
            return np.bincount((at[:, None] * width + places).ravel(), by.ravel(), size * width).reshape(size, width)

        for i in range(0, tokens.shape[1], BATCH):
            far, near, word = tokens[:, i : i + BATCH].astype(np.intp)
            noise = rng.choice(size, NOISE, p=shares)
            context, output, offset = (x.astype(np.float32) for x in (self.context, self.output, self.bias - odds))
            by_near, by_far = self.near.astype(np.float32), self.far.astype(np.float32)
            last, before, target, others = context.take(near, 0), context.take(far, 0), output.take(word, 0), output[noise]
            guess = last * by_near + before * by_far
            # 1 / (1 + exp(x)) is (1 - tanh(x / 2)) / 2
            miss = 0.5 - 0.5 * np.tanh(0.5 * (np.einsum("ij,ij->i", guess, target) + offset[word]))
            false = -0.5 - 0.5 * np.tanh(0.5 * (guess @ others.T + offset[noise]))
            pull = miss[:, None] * target + false @ others
            step.output[:] = add(word, miss[:, None] * guess)
            np.add.at(step.output, noise, false.T @ guess)
            step.bias[:] = np.bincount(word, miss, size) + np.bincount(noise, false.sum(0), size)
            step.context[:] = add(near, pull * by_near) + add(far, pull * by_far)
            step.near[:], step.far[:] = np.einsum("ij,ij->j", pull, last), np.einsum("ij,ij->j", pull, before)
            memory.weights += step.weights**2
            self.weights += rate * step.weights / np.sqrt(memory.weights + 1)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural-log scores of (last word, word) and (word before last, word), and the log normaliser of both."""
        near = (self.context * self.near) @ self.output.T + self.bias
        far = (self.context * self.far) @ self.output.T
        peak, peak_far = near.max(1, keepdims=True), far.max(1, keepdims=True)
        total = np.log(np.exp(near - peak) @ np.exp(far - peak_far).T) + peak + peak_far.T
        return near.astype(np.float32), far.astype(np.float32), total.astype(np.float32)


def _with_context(stream: np.ndarray) -> np.ndarray:
    """Columns of (word before last, last word, word) for texts in a row, each with END as its last number."""
    far, near = np.full_like(stream, END), np.full_like(stream, END)
    near[1:], far[2:] = stream[:-1], stream[:-2]
    far[near == END] = END  # a text's first word does not see the text before it
    return np.stack([far, near, stream])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with its tokens, about SLICE at a time; where they are cut does not depend on the batches."""
    held, size, part = [], 0, -1
    for batch in batches:
        for own, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and (own != part or size >= SLICE):
                yield part, _with_context(np.concatenate(held))
                held, size = [], 0
            part = own
            held.append(np.frombuffer(numbers.as_buffer(), STORED))
            size += len(held[-1])
    if held:
        yield part, _with_context(np.concatenate(held))


def fit_log_bilinear(texts: DataFrame, shares: np.ndarray, width: int, rate: float, parts: int = 1, rounds: int = 3) -> LogBilinear:
    """Train on every row of `texts` in each round.

    `texts` has a hash `place`, which deals the rows into parts and orders them, and the word `numbers` of each
    text; `shares` are the tokens' shares by number.
    """
    model = LogBilinear.start(shares, width)
    size, tasks = len(model.weights), min(parts, MOST_TASKS)
    dealt = texts.select(F.pmod("place", F.lit(parts)).cast("int").alias("part"), F.xxhash64("place").alias("place"), "numbers")
    ordered = dealt.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part", "place").select("part", "numbers").checkpoint()
    state = np.stack([model.weights, np.zeros(size)])  # the weights and the sums of their squared steps
    for turn in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast(state)

        def train(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            total, seen, part, trained = np.zeros((2, size)), 0, -1, 0
            for own, tokens in _slices(batches):
                if own != part:
                    if trained:
                        total += trained * np.stack([model.weights, memory.weights])
                    model, memory = (LogBilinear(x.copy(), len(shares), width) for x in sent.value)
                    rng, part, trained = np.random.default_rng([turn, own]), own, 0
                count = tokens.shape[1]
                model.train(tokens[:, rng.permutation(count)], shares, memory, rng, rate)
                trained, seen = trained + count, seen + count
            if seen:
                total += trained * np.stack([model.weights, memory.weights])
                place = np.arange(2 * size, dtype=np.int32)
                yield pa.RecordBatch.from_pydict({"place": place, "total": total.ravel(), "seen": np.full(2 * size, float(seen))})

        trained = ordered.mapInArrow(train, "place int, total double, seen double")
        means = trained.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean")).toPandas()
        if means.empty:
            break
        state = means.sort_values("place")["mean"].to_numpy().reshape(2, size)
    return LogBilinear(state[0].copy(), len(shares), width)


def most_frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """Words with their counts, frequent ones first: all that reach some least count, chosen so that they are `most` at most.

    Words are first counted by the size of their count, so that no others come to the driver.
    """
    step = F.floor(8 * F.log2("n"))
    least, held = None, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += r["count"]
        if held > most:
            break
        least = r.step
    if least is None:
        return []
    return sorted(((r.word, r.n) for r in counts.where(step >= least).collect()), key=lambda x: (-x[1], x[0]))


def number_words(rows: DataFrame, text: str, index: dict[bytes, tuple[int, int]]) -> DataFrame:
    """Replace `text` by the numbers of its words and by what their counts say; `index` gives a word's number and count.

    `others` are the words that `index` lacks. Results leave a task a slice of texts at a time.
    """
    sent = rows.sparkSession.sparkContext.broadcast(index)
    kept = [c for c in rows.columns if c != text]
    adds = "numbers binary, n_tokens long, n_known long, logs double, rare_logs double, n_rare long, others array<struct<word:string,times:long>>"
    returns = StructType([rows.schema[c] for c in kept] + StructType.fromDDL(adds).fields)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value

        def look_up(found: list[bytes]) -> tuple[np.ndarray, ...]:
            number, n = np.array([index.get(w, (RARE, -1)) for w in found], np.int64).T
            return number.astype(STORED), n, np.log10(np.maximum(n, 0) + 1), np.fromiter(found, object, len(found))

        memo = WordMemo(look_up, 150_000)

        def measure(texts: list[str]) -> list[pa.Array]:
            words = [[*t.encode().lower().split(), END_WORD] for t in texts]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes)
            own = memo.rows([w for ws in words for w in ws])
            number, n, logs = (c.take(own) for c in memo.columns[:3])
            rare, new = number == RARE, np.flatnonzero(n < 0)
            names, cuts = memo.columns[3][own[new]].tolist(), np.searchsorted(new, ends).tolist()
            others = [Counter(names[a:b]) for a, b in zip([0, *cuts], cuts)]
            word = pa.array([w.decode() for c in others for w in c], pa.string())
            times = pa.array([k for c in others for k in c.values()], pa.int64())
            data, width = number.tobytes(), STORED.itemsize
            total = lambda x: pa.array(np.add.reduceat(x, ends - sizes))
            return [
                pa.array([data[(b - a) * width : b * width] for a, b in zip(sizes.tolist(), ends.tolist())], pa.binary()),
                pa.array(sizes),
                total((n > 0).astype(np.int64)),
                total(logs),
                total(logs * rare),
                total(rare.astype(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, others)]), pa.int32()), pa.StructArray.from_arrays([word, times], ["word", "times"])
                ),
            ]

        for batch in batches:
            at, columns = 0, [batch.column(c) for c in kept]
            for texts in text_slices(x.as_py() for x in batch.column(text)):
                if texts:
                    yield pa.RecordBatch.from_arrays([*(c.slice(at, len(texts)) for c in columns), *measure(texts)], returns.names)
                    at += len(texts)

    return rows.mapInArrow(number, returns)


def log_probability(numbers: Column, spark, model: LogBilinear) -> Column:
    """The natural logarithm of the model's probability of each text, given by its word numbers."""
    sent = spark.sparkContext.broadcast(model.tables())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        near, far, normaliser = sent.value
        for batch in batches:
            logs = np.zeros(len(batch))
            for i, text in enumerate(batch):
                a, b, c = _with_context(np.frombuffer(text, STORED))
                logs[i] = (near[b, c] + far[a, c] - normaliser[b, a]).sum(dtype=np.float64)
            yield pd.Series(logs)

    return score(numbers)


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", words: int = 1_000, frequent: int = 100_000, width: int = 16, rate: float = 0.1, part_tokens: int = 1_000_000
) -> DataFrame:
    """Score every text of `docs` by a model of those for which `learn` holds; a null text has its end only.

    Returns a row for each row of `docs`, also where keys repeat or are null: `key`, `n_tokens` and `n_known`
    (tokens that occur in training), `train_tokens`, `base_score` (log10 probability by counts plus one) and
    `score` (log10 probability by the model). Words are runs without ASCII white space, A-Z in lower case, and
    each text ends with a token of its own. `words` is the size of the model's own vocabulary (65,536 at most),
    `frequent` the most counts that travel to the tasks, and `part_tokens` the size of the parts that are trained on side by side.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = rows.where("learn")
    counts = count_words(training, "text", lower=True).checkpoint()
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = most_frequent(counts, frequent)
    known = head[: words - 2]
    rare, kinds = total - sum(n for _, n in known), distinct - len(known)
    tokens, types = total + ends, distinct + (ends > 0)
    shares = np.array([ends, rare, *(n for _, n in known)], float) + 1
    index = {w.encode(): (i if i < words else RARE, n) for i, (w, n) in enumerate(head, start=2)} | {END_WORD: (END, ends)}
    place = F.xxhash64("key", "text")  # equal texts of different keys spread
    first = number_words(rows.withColumns({"row": F.monotonically_increasing_id(), "place": place}), "text", index).checkpoint()
    parts = max(1, -(-tokens // part_tokens))
    model = fit_log_bilinear(first.where("learn"), shares / shares.sum(), width, rate, parts)
    asked = first.select("row", F.inline("others"))
    found = asked.join(counts, "word").groupBy("row").agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    scored = first.drop("others", "place", "learn").withColumn("model", log_probability(F.col("numbers"), spark, model) / float(np.log(10))).drop("numbers")
    more, times = F.coalesce("more", F.lit(0.0)), F.coalesce("times", F.lit(0))
    return scored.join(found, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + times).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + more - F.col("n_rare") * float(np.log10(rare + kinds + 1))).alias("score"),
    )
