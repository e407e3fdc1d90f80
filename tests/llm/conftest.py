"""Small made-up documents with odd rows, and the shared Spark session."""

from __future__ import annotations

import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_slot string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests: copies, near copies, shared passages, nulls, empties, repeated rows and ids."""
    rng = random.Random(3)
    passage, base = _prose(rng, 90), _prose(rng, 120)
    texts = [_prose(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{_prose(rng, 30)} {passage} {_prose(rng, 20)}é" for _ in range(4)]
    texts += [base, base, base.upper(), "", None, " \n\t", "one", "one two", "ab " * 400, _prose(rng, 5000)]
    for _ in range(90):
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "kept") for i, t in enumerate(texts)]
    rows += [rows[5], (6, "another text under a used id", "en", "s0", 1, None), (None, "no id", "en", "s1", 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
