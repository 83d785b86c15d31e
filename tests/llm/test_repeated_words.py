"""Repeated words and lines against plain counting. The texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

from fleetshift.llm import quality


def plain_count(words, window=5):
    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    times = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(window)})


def test_windows_end_with_their_text():
    rng = random.Random(3)
    for _ in range(60):
        # Few words and short texts, so that texts share openings and endings with their neighbours.
        texts = [rng.choices(range(3), k=rng.randrange(0, 14)) for _ in range(rng.randrange(1, 30))]
        rows = np.array([w for t in texts for w in t], np.int64)
        found = quality.repeated_words(rows, np.cumsum([0, *map(len, texts)]))
        assert found.tolist() == [*map(plain_count, texts)]


def test_neighbouring_texts_do_not_change_the_count(spark, tokenizers):
    import os

    from pyspark.sql import functions as F

    texts = ["a b c d e f g h i j a b c", "d e x", "a b c d e a b c d e", "same\n\nline\nsame\n line\nsame", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    figures = quality.measure_text(spark, F.col("text"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = [(r.f.n_repeat_words, r.f.n_dup_lines) for r in table.orderBy("doc_id").select(figures.alias("f")).collect()]
    assert found == [(0, 0), (0, 0), (10, 0), (0, 2), (0, 0), (0, 0)]
