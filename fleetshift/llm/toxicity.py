"""Toxicity by compression distance.

A zstandard dictionary trained on toxic text shortens toxic windows more than one trained on ordinary text.
Both dictionaries share a base of ordinary text; the toxic one adds the strings that set toxic text apart, so
that the difference in compressed length comes from these alone. Differences of a text's windows become a
probability by a logistic curve, calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetshift.llm.words import sample_by_label, text_function

WINDOW = 256  # bytes
LEVEL = 12  # the first level that looks for the shortest encoding of so short a window
GRAM = 5  # letters of the strings that are compared between the classes
LETTERS = re.compile(r"\w+")


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """The content that zstandard picks from the samples; the samples themselves where they are too few."""
    try:
        whole = zstandard.train_dictionary(size + 512, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]
    return whole[-size:]  # entropy tables come first


def windows(text: str) -> list[bytes]:
    data = text.lower().encode()
    return [data[i : i + WINDOW] for i in range(0, len(data), WINDOW)] or [b""]


def spread(items: list, most: int) -> list:
    """At most `most` of the items, at even distances."""
    count = min(len(items), most)
    return [items[i * len(items) // count] for i in range(count)]


def _grams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]


def telling_parts(toxic: list[str], ordinary: list[str], times: float = 8, least: float = 0.01) -> list[bytes]:
    """The parts of words that occur in `least` of the toxic texts and `times` as often as in ordinary ones."""

    def texts_with(texts: list[str]) -> Counter:
        return Counter(g for t in texts for g in {g for w in set(LETTERS.findall(t.lower())) for g in _grams(w)})

    bad, good = texts_with(toxic), texts_with(ordinary)
    floor = max(3, least * len(toxic))
    telling = {g for g, n in bad.items() if n >= floor and n / len(toxic) > times * (good[g] + 1) / max(len(ordinary), 1)}
    parts = []
    for text in toxic:
        for word in LETTERS.findall(text.lower()):
            hits = [i for i, g in enumerate(_grams(word)) if g in telling]
            if hits:
                parts.append(f" {word} "[hits[0] : hits[-1] + GRAM].encode())
    return parts


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def evidence(self):
        """A function from a text to the bytes that the toxic dictionary saves: most, top three and mean by window."""
        a, b = compressor(self.ordinary).compress, compressor(self.toxic).compress

        def measure(text: str) -> tuple[float, float, float]:
            saved = sorted((len(a(w)) - len(b(w)) for w in windows(text)), reverse=True)
            return saved[0], sum(saved[:3]), sum(saved) / len(saved)

        return measure

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(evidence)), _steps(evidence)])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _steps(evidence: np.ndarray) -> np.ndarray:
    """Savings count up to a point only: one clear window is enough."""
    return np.clip(evidence, -4, [12, 24, 6])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", each: int = 2_000, samples: int = 20_000) -> ToxicityModel | None:
    """Train on about `each` texts of either label (1: toxic, 0: not), a bounded sample that comes to the driver.

    The dictionary of ordinary text is trained on `samples` windows at most, spread evenly over those texts.
    None if a label is missing. Rows of `labels` without a label, and documents without a text, are left out.
    """
    wanted = sample_by_label(labels.where(F.col(label).isin(0, 1)), label, key, each).select(key, label)
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(wanted), key).orderBy(key).collect()
    texts = {k: [r[text] for r in rows if r[label] == k] for k in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return None
    seen = {k: t[: (len(t) * 2 + 2) // 3] for k, t in texts.items()}
    parts = telling_parts(seen[1], seen[0])
    base = train_dictionary(spread([w for t in seen[0] for w in windows(t)], samples), 8_000)
    extra = train_dictionary([b"".join(parts[i : i + 12]) for i in range(0, len(parts), 12)], 724) if parts else b""
    model = ToxicityModel(base, extra + base, np.zeros(4))
    measure = model.evidence()
    rest = [(measure(t), k) for k in (0, 1) for t in texts[k][len(seen[k]) :] or seen[k]]
    evidence, toxic = np.array([e for e, _ in rest], float), np.array([k for _, k in rest], float)
    # Both labels are sampled alike, so each counts by its share of all labelled rows.
    share = dict(labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect())
    weight = np.where(toxic == 1, share[1] / max(toxic.sum(), 1), share[0] / max((1 - toxic).sum(), 1))
    weight *= len(toxic) / weight.sum()
    x = np.column_stack([np.ones(len(toxic)), _steps(evidence)])
    for _ in range(25):
        p = model.probability(evidence)
        slope = x.T @ (weight * (toxic - p)) - 0.1 * model.weights
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        model.weights = model.weights + np.linalg.solve(curve, slope)
    return model


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """A struct whose `score` is the probability that a text is toxic. Null texts are empty texts; without a model all are 0."""
    if model is None:
        return F.struct(F.lit(0.0).alias("score"))

    def prepare():
        measure = model.evidence()
        return lambda texts: {"score": model.probability(np.array([measure(t) for t in texts], float).reshape(-1, 3))}

    return text_function("score double", prepare)(text)
