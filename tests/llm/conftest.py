"""Small tables for the text operators. All texts are made up for the tests."""

import os
import random

import pytest

FRENCH = "le la les des une dans pour avec sur est pas que qui nous vous maison jardin fleur oiseau rivière".split()
ENGLISH = "the of and to in that with for this from house garden flower bird river walking under bright morning".split()
SCHEMA = "doc_id long, text string, lang string, source string, size string, key string, _words string"


def prose(words: list[str], n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="session")
def docs(spark):
    """English and French texts with copies, odd rows, and extra columns whose names the operators use themselves."""
    rows = [(i, prose(ENGLISH if i % 2 else FRENCH, 40 + i, i), "en" if i % 2 else "fr", f"s{i % 3}") for i in range(60)]
    rows += [(60, rows[1][1], "en", None), (61, rows[1][1].upper(), "en", "s1")]
    rows += [(62, None, None, None), (63, "", "en", "s0"), (64, " \n\t", None, "s0"), (65, "12 34 !?", None, "s0")]
    rows += [(66, "the " * 30_000, "en", "s2"), (67, "x" * 70_000, None, "s2"), (68, "日本語 <|endoftext|> it's\x1f café ½", "en", "s1")]
    return spark.createDataFrame([(*r, "a", "b", None) for r in rows], SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
