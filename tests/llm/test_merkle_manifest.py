"""Hash-tree manifest against a tree built in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terracarbon.llm.merkle_manifest import folded_root, merkle_manifest, row_hash, siblings_hash

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of a list of hashes, and the siblings of each from the leaf up."""
    above = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 3 * 3
            above[leaf] += [n for j, n in enumerate(nodes[run : run + 3], run) if j != i]
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], above


def _expected(rows):
    groups = defaultdict(list)
    for row in rows:
        leaf = _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort()
        trees.append(_tree([leaf for *_, leaf in groups[name]]))
    root, over = _tree([top for top, _ in trees])
    out = []
    for name, (top, above), upper in zip(names, trees, over, strict=True):
        for (named, key, leaf), own in zip(groups[name], above, strict=True):
            out.append((key if named else None, leaf, top, root, _hash(*own, *upper)))
    return sorted(out, key=str)


def _found(docs):
    found = merkle_manifest(docs, FIELDS)
    wrong = found.where(~folded_root("leaf", "proof").eqNullSafe(F.col("root"))).count()
    assert wrong == 0
    found = found.select("doc_id", "leaf", "subroot", "root", siblings_hash("proof"))
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("kept", ["true", "doc_id = 3", "source = 's1'", "doc_id in (1, 2, 7)"])
def test_equals_a_tree_in_python(docs, kept):
    some = docs.where(kept)
    assert _found(some) == _expected([tuple(r) for r in some.select(*FIELDS).collect()])


def test_a_changed_row_fails_and_clashing_names_do_no_harm(docs):
    clash = docs.withColumns({"node": F.lit("own"), "place": row_hash(*FIELDS[:-1], F.concat("text", F.lit(" ")))})
    found = merkle_manifest(clash, FIELDS, carry=["node", "place"])
    passed = found.select("node", (folded_root("place", "proof") == F.col("root")).alias("ok"), "doc_id").collect()
    # A null text stays null, so only its row passes.
    null_texts = docs.where("text is null").count()
    assert {r.node for r in passed} == {"own"}
    assert sum(r.ok for r in passed) == null_texts == 1


def test_empty_table(nothing):
    assert merkle_manifest(nothing, FIELDS).count() == 0
