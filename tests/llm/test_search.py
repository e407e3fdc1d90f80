"""Search against scoring every document for every query in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from terracarbon.llm import search as engine
from terracarbon.llm.search import search
from terracarbon.sources import files


def _words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[0-9a-zA-Z\u0080-\U0010ffff]+", lowered)


def _by_hand(rows, queries, k):
    texts = [(key, Counter(_words(text))) for key, text in rows]
    mean = sum(sum(c.values()) for _, c in texts) / len(texts)
    n = Counter(w for _, c in texts for w in c)
    out = {}
    for query, text in queries:
        scored = []
        for key, counts in texts:
            norm = 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean)
            score = sum(
                math.log1p((len(texts) - n[w] + 0.5) / (n[w] + 0.5)) * counts[w] * 2.2 / (counts[w] + norm)
                for w in set(_words(text))
                if counts[w]
            )
            if score:
                scored.append((-round(score, 6), key is not None, key or 0))
        out[query] = sorted(scored)[:k]
    return {q: hits for q, hits in out.items() if hits}


def _found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((-r.score, r.doc_id is not None, r.doc_id or 0))
    return out


def _same(got, expected):
    assert got.keys() == expected.keys()
    for query, hits in expected.items():
        assert [h[1:] for h in got[query]] == [h[1:] for h in hits], query
        assert all(abs(a[0] - b[0]) < 1e-5 for a, b in zip(got[query], hits, strict=True))


def test_equals_scoring_every_pair(docs, monkeypatch):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    queries = docs.where("doc_id % 5 = 0 and doc_id <> 5").select(F.col("doc_id").alias("query_id"), "text")
    expected = _by_hand(rows, [(r.query_id, r.text) for r in queries.collect()], 4)
    _same(_found(search(docs, queries, k=4)), expected)
    # The same in several blocks of queries.
    monkeypatch.setattr(engine, "WORDS_AT_ONCE", 300)
    _same(_found(search(docs, queries, k=4)), expected)


def test_large_shard_with_pruning(spark):
    """Made-up texts whose words follow a steep frequency curve, so that most words are skipped."""
    import random

    rng = random.Random(11)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    rows = list(enumerate(texts + texts[:40]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    queries = docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    _same(_found(search(docs, queries)), _by_hand(rows, rows[::100], 10))


def test_a_shard_scores_only_documents_that_can_reach_the_floor(monkeypatch):
    """Made-up postings: the best documents are the same whether all or only the pivots are scored in full."""
    rng = np.random.default_rng(3)
    text = np.repeat(np.arange(600), 30)
    terms = np.minimum(rng.zipf(1.3, len(text)), 4000).astype(np.uint64)
    pairs, times = np.unique(np.stack([text.astype(np.uint64), terms]), axis=1, return_counts=True)
    run = (pairs[0].astype(np.int64), pairs[1], times, np.full(600, 30))
    built = engine._shard([pa.array(range(600))], [run])
    shard = engine._Shard({name: built.column(name)[0] for name in built.schema.names}, 30.0)
    asked = np.flatnonzero(shard.counts > 1)[:200]
    query, weights = np.repeat(np.arange(4), 50), np.linspace(5, 1, 200)
    whole = np.zeros((4, 600))
    for q, term, weight in zip(query, asked, weights, strict=True):
        at = slice(shard.starts[term], shard.starts[term] + shard.counts[term])
        whole[q, shard.docs[at]] += weight * shard.gain[at]
    best = -np.sort(-whole, axis=1)[:, :5]
    for pivots in (0, engine.MANY_PIVOTS, 10**9):
        monkeypatch.setattr(engine, "MANY_PIVOTS", pivots)
        for floors in (np.zeros(4), best[:, 2].copy()):
            found, _, scores = shard.best(query, asked, weights, floors, 5)
            for q in range(4):
                assert np.allclose(scores[found == q], best[q][best[q] >= floors[q] - 1e-6], atol=1e-5)


def test_more_shards_return_hardly_more_documents(spark, monkeypatch):
    """Made-up texts, half of them copies of one, in 64 shards that each hold more than k good answers."""
    rng = np.random.default_rng(5)
    texts = ["the same words" if i % 2 else " ".join(f"w{w}" for w in rng.integers(0, 30, 12)) for i in range(1024)]
    rows = list(enumerate(texts))
    written = []

    def write_and_read(df, path, *options):
        table = files.write_and_read(df, path, *options)
        written.append((path.rsplit("/", 1)[-1], table.count()))
        return table

    monkeypatch.setattr(engine, "write_and_read", write_and_read)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(64)
    queries = docs.where("doc_id % 50 < 2").select(F.col("doc_id").alias("query_id"), "text")
    asked = [r for r in rows if r[0] % 50 < 2]
    _same(_found(search(docs, queries, k=5)), _by_hand(rows, asked, 5))
    assert dict(written)["index"] == 64
    # Each of some four turns returns about three times k.
    assert sum(n for name, n in written if name == "hits") < 16 * 5 * len(asked)


def test_turns_grow_evenly_and_hold_every_lot():
    shards = {90: 1, 71: 1, 60: 2, 52: 3, 40: 9, 33: 10, 20: 38, 3: 100, 0: 92}
    assert engine._turns(shards) == [(90, 90), (60, 71), (40, 52), (20, 33), (0, 3)]
    assert engine._turns({}) == []


def test_empty_tables(docs, nothing):
    queries = docs.select(F.col("doc_id").alias("query_id"), "text")
    assert search(nothing, queries).count() == 0
    assert search(docs, queries.limit(0)).columns == ["query_id", "rank", "doc_id", "score"]
    assert search(docs, queries.limit(0)).count() == 0
