"""Collocations against counting every phrase in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.conftest import data_root
from terracarbon.llm import collocations as co


def _expected(rows, least, subsumed, most):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                inside[part] = max(inside[part], a)
    found = []
    for (lang, *words), a in phrases.items():
        if inside[(lang, *words)] and 100 * inside[(lang, *words)] >= subsumed * a:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    found.sort()
    out, ranks = [], Counter()
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def _found(docs, **options):
    return sorted(tuple(r) for r in co.collocations(docs, **options).collect())


def test_equals_counting_every_phrase(spark, monkeypatch):
    # Few words, so that many phrases repeat; made up for the test.
    rng = random.Random(5)
    vocabulary = ["the", "The", "a", "of", "new", "york", "city", "été", "x\x0by", "end.", "stop", "-", "é,b"]
    rows = []
    for i in range(400):
        some = rng.choices(vocabulary, [9, 3, 5, 5, 2, 2, 2, 1, 1, 2, 1, 1, 1], k=rng.randint(0, 60))
        rows.append((["en", "fr", None, "und"][i % 4], rng.choice([" ", "  ", "\t"]).join(some)))
    rows += [("en", None), ("de", ""), ("de", "one"), ("en", "New York City hall " * 50), ("en", "\n" * 100)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    # Low bounds, so that tasks pass their stripes on early and common prefixes are cut into parts.
    monkeypatch.setattr(co, "COMMON", 50)
    for least, most in ((5, 40), (12, 3)):
        assert _found(docs, least=least, most=most, held=100) == _expected(rows, least, 80, most)


def test_equals_counting_on_the_corpus(spark):
    docs = spark.read.parquet(f"{data_root('odd')}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    got = _found(docs, least=10)
    assert got == _expected(rows, 10, 80, 2000)
    assert len(got) > 100


@pytest.mark.parametrize("rows", [[], [(None, None, 1)]])
def test_nothing_to_find(spark, rows):
    assert co.collocations(spark.createDataFrame(rows, "lang string, text string, word int")).count() == 0
