"""Exact duplicates against a grouping in Python and against SQL."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows, data_root, duck_frame
from terracarbon.llm import exact_duplicates as ed


def _expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key or 0, key))
    out = []
    for members in groups.values():
        members.sort()
        out += [(m[3], members[0][3], len(members), i == 0) for i, m in enumerate(members)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [True, False])
def test_equals_grouping_by_text(docs, monkeypatch, small):
    spark = docs.sparkSession
    # Made up for the test: long texts that differ only after the part that the first hash covers.
    tail = [(900, "x" * 300 + "a"), (901, "x" * 300 + "b"), (902, "x" * 300 + " a"), (903, "\x0bx" * 300 + "a ")]
    more = spark.createDataFrame([(k, t, "clash") for k, t in tail], "doc_id long, text string, digest string")
    every = docs.unionByName(more, allowMissingColumns=True)
    monkeypatch.setattr(ed, "is_small", lambda df: small)
    rows = [(r.doc_id, r.text) for r in every.collect()]
    got = ed.exact_duplicates(every, carry=["digest"]).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows)
    assert {r.group_size for r in got} > {1, 2}


def test_empty_table(nothing):
    assert ed.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql(spark, scale):
    got = ed.run_exact_duplicates(spark, data_root(scale)).toPandas()
    assert_same_rows(got, duck_frame(data_root(scale), ed.EXACT_DUPLICATES_SQL))
