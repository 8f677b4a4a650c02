"""Small corpora for the operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A function of (seed, n) that gives n made-up words."""
    def make(seed: int, n: int, letters: str = "abdeghiklmnorstu") -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return make


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Null, blank, short, long and repeated texts, null sources, and columns named like the operators' own."""
    long = " ".join(words(1, 30_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "one", "b"), (5, "ein\nzwei drei vier\n\nÄhre", "b"),
            (6, long, "a"), (7, long, None), (8, "one two", None), (8, "one two", None), (9, "\n".join(["same line"] * 50), "c")]
    return spark.createDataFrame(
        [(*row, "x", 0, 0.0, "y") for row in rows],
        "doc_id long, text string, source string, lang string, size int, score double, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
