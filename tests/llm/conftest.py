"""Small corpora made up for these tests."""

from __future__ import annotations

import random

import pytest

#: Extra columns are named like columns that operators add.
SCHEMA = "doc_id long, text string, source string, n_chars long, size string, content string, kept string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ko", "li", "mé", "ru", "sta"]) for _ in range(rng.randint(1, 5))) for _ in range(words)]


@pytest.fixture(scope="session")
def words():
    """A function that makes up words: ``words(seed, number)``."""
    return prose


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(id, text, source): copies, near copies, a shared passage, nulls, empty and very long texts, repeated rows."""
    passage = prose(1, 90)
    near = prose(2, 200)
    changed = [*near[:100], "other", *near[101:]]
    plain = [prose(s, 60 + s) for s in range(10, 22)]
    out = [
        (1, " ".join(near), "b"),
        (2, " ".join(changed), "a"),
        (3, " ".join(near), None),
        (4, " ".join(prose(3, 80) + passage + prose(4, 50)), "a"),
        (5, " ".join(prose(5, 30) + passage + prose(6, 70)), "b"),
        (6, None, "a"),
        (7, "", "b"),
        (8, " \n\t ", "b"),
        (9, "one two", None),
        (10, " ".join(prose(7, 30_000)), "c"),
        (11, "ha " * 3000, "c"),
        (None, " ".join(prose(8, 70)), "c"),
        (12, "a" * 5000, "a"),
    ]
    out += [(20 + k, " ".join(p), "abc"[k % 3]) for k, p in enumerate(plain)]
    return [*out, out[3], out[5]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", None, "y") for i, t, s in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
