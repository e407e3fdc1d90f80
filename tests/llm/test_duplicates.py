"""Near duplicates and repeated passages against brute force over small made-up documents."""

from __future__ import annotations

import re
from collections import Counter

from terracarbon.llm.near_duplicates import near_duplicates
from terracarbon.llm.repeated_passages import repeated_passages, without_partial_characters


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_components_equal_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    sets = [_shingles(t, 3) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    expected = sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))
    got = near_duplicates(docs.where("doc_id is not null"), size=3, percent=90).collect()
    assert sorted(map(tuple, got)) == expected
    assert max(Counter(r.component_id for r in got).values()) > 64


def test_repeated_passages_equal_counting_every_string(docs):
    length = 120
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = []
    for key, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected.append((key, kept, len(text), sum(gone), runs))
    got = repeated_passages(docs, length=length).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=str) == sorted(expected, key=str)
    assert sum(e[3] for e in expected) > 0


def test_kept_text_is_the_kept_bytes_without_partial_characters(docs):
    as_bytes = repeated_passages(docs, length=120).select("doc_id", without_partial_characters("kept"), "n_removed")
    as_text = repeated_passages(docs, length=120, as_text=True).select("doc_id", "kept", "n_removed")
    assert sorted(map(tuple, as_text.collect()), key=str) == sorted(map(tuple, as_bytes.collect()), key=str)


def test_empty_tables(nothing):
    assert near_duplicates(nothing).count() == 0
    assert repeated_passages(nothing).count() == 0
