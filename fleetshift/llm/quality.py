"""Quality rules from how a public tokenizer takes a text apart.

Natural text gives a tokenizer trained on such text long tokens, hardly any single bytes and a varied mix of
tokens. `measure_text` gives the figures of each text, `judge_tokens` rejects those outside the band of their
language or script.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetshift.llm.words import WordMemo, text_function
from fleetshift.operators.joins import join_small

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a window that counts as repeated
SCRIPTS = {"latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F), "arabic": (0x0590, 0x06FF)}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FIGURES = f"{COUNTS}, n_tokens long, chars_per_token double, byte_share double, entropy double, script string"


#: By script: the largest share of byte tokens and the least entropy, as a share of the most that a text's
#: number of tokens can have. `other` holds for texts without letters and for scripts that are not listed.
LIMITS = {"latin": (0.10, 0.38), "greek": (0.30, 0.35), "cyrillic": (0.20, 0.35), "arabic": (0.40, 0.35), "other": (0.60, 0.30)}


def script_of(word: str) -> int:
    """The place in SCRIPTS of a word's first letter, their number for other letters, -1 without a letter."""
    first = next((ord(c) for c in word if c.isalpha()), None)
    if first is None:
        return -1
    return next((i for i, (a, b) in enumerate(SCRIPTS.values()) if a <= first <= b), len(SCRIPTS))


def repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, the words that lie in a WINDOW of words found twice or more in it, the first included.

    `rows` numbers the words of all texts, `ends` bounds each text. Windows are told apart by numbering
    sequences one word longer at a time, so different ones never mix.
    """
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    # Windows that would run into the next text are none, so they are left out before counting.
    start = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1 :])
    code, times = owner[start], np.zeros(0, np.int64)
    for i in range(WINDOW):
        _, code, times = np.unique(code * (rows.max(initial=0) + 1) + rows[start + i], return_inverse=True, return_counts=True)
    marks = np.zeros(len(rows) + 1, np.int64)
    again = start[times[code] > 1]
    np.add.at(marks, again, 1)
    np.add.at(marks, again + WINDOW, -1)
    return np.bincount(owner, np.cumsum(marks)[:-1] > 0, len(ends) - 1).astype(np.int64)


def measure_text(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """A struct of FIGURES for a whole text. Null and empty texts have 0 in all and the script `other`.

    Words are runs without ASCII white space, each tokenized by itself with the SentencePiece file at
    `vocabulary`, which is read here and sent to the tasks.
    """
    with open(vocabulary, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    names = [*SCRIPTS, "other"]

    def prepare():
        tokenizer = SentencePieceProcessor(model_proto=model.value)
        size = tokenizer.get_piece_size()
        is_byte = np.array([tokenizer.is_byte(i) for i in range(size)])

        def take_apart(words: list[bytes]) -> tuple[np.ndarray, ...]:
            texts = [w.decode() for w in words]
            ids = tokenizer.encode(texts, num_threads=1)
            held = np.fromiter((np.array(x, np.int32) for x in ids), object, len(ids))
            return held, np.fromiter(map(script_of, texts), np.int64, len(texts))

        memo = WordMemo(take_apart)

        def measure(texts: list[str]) -> dict:
            data = [t.encode() for t in texts]
            words = [d.split() for d in data]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum([0, *lengths])
            rows = memo.rows(list(chain.from_iterable(words)))
            tokens, bytes_, entropy = (np.zeros(len(texts)) for _ in range(3))
            script = np.full(len(texts), len(SCRIPTS))
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if a == b:
                    continue
                ids = np.concatenate(memo.columns[0][rows[a:b]])
                shares = np.unique(ids, return_counts=True)[1] / max(len(ids), 1)
                tokens[i], bytes_[i] = len(ids), is_byte[ids].sum()
                entropy[i] = -(shares * np.log(shares)).sum() / np.log(max(len(ids), 2))
                found = memo.columns[1][rows[a:b]]
                if (found >= 0).any():
                    script[i] = np.bincount(found[found >= 0]).argmax()
            spaces = np.array([sum(map(t.count, " \t\n\v\f\r")) for t in texts], np.int64)
            chars = np.fromiter(map(len, texts), np.int64, len(texts)) - spaces
            return {
                "n_words": lengths,
                "word_chars": chars,
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                "n_dup_lines": [repeated_lines(d) for d in data],
                "n_repeat_words": repeated_words(rows, ends),
                "n_tokens": tokens.astype(np.int64),
                "chars_per_token": chars / np.maximum(tokens, 1),
                "byte_share": bytes_ / np.maximum(tokens, 1),
                "entropy": entropy,
                "script": np.array(names, object)[script],
            }

        return measure

    return text_function(FIGURES, prepare)(text)


def too_little_text(figures: Column, least_words: int = 10, most_repeated: int = 20) -> Column:
    """Fewer than `least_words` words, or over `most_repeated` percent of them in repeated windows."""
    words = figures["n_words"]
    return (words < least_words) | (100 * figures["n_repeat_words"] > most_repeated * words)


def judge_tokens(measured: DataFrame, figures: str, group: Column, reach: float = 3.0, name: str = "natural") -> DataFrame:
    """Add `name`: whether the tokens of each text look like those of its group, a language or script.

    The band of characters per token lies `reach` interquartile ranges beyond the quartiles of the group's
    texts, all of them counted; few tokens vary more, so short texts have wider bands. LIMITS hold besides.
    `group` may be null, which is a group too. `measured` is read twice, so it should be stored.
    """
    own = F.col("own")
    ratio, tokens = own["chars_per_token"], F.greatest(own["n_tokens"], F.lit(1))
    grouped = measured.select(F.struct("*").alias("row"), F.col(figures).alias("own"), F.coalesce(group.cast("string"), F.lit("")).alias("group"))
    quartiles = F.percentile_approx(ratio, [0.25, 0.75], 10_000).alias("quartiles")
    bands = grouped.where(tokens > 1).groupBy("group").agg(quartiles).checkpoint()
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    room = reach * (high - low) * F.sqrt(1 + 100 / tokens)
    limited = F.lit(False)
    for script, (bytes_, entropy) in LIMITS.items():
        good = (own["byte_share"] <= bytes_) & (own["entropy"] >= entropy)
        limited = F.when(own["script"] == script, good).otherwise(limited)
    verdict = limited & F.coalesce(ratio.between(low - room, high + room), F.lit(True))
    return join_small(grouped, bands, "group", "left").select("row.*", verdict.alias(name))
