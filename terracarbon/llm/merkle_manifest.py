"""Hash-tree manifest of a dataset: one root, and a proof for every row.

The rows of each group (source) are the leaves of a tree, in the order of
their keys; the groups' roots are in turn the leaves of the tree above them.
A level is built by a pivot: conditional aggregates spread the children of
each parent over ``FANOUT`` slot columns.  All slots together give the
parent's hash; all slots but one give the siblings that the child in that
slot needs to prove its place.

Levels shrink by the fanout, so all of them together hold half as many nodes
as there are rows.  Rows are numbered by a range sort, which splits a group
that holds a third of them like any other stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.operators.lookup import sized_broadcast
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

FANOUT = 3
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
NO_PROOF = "array<struct<before:string,after:string>>"


def row_hash(*values: str | Column) -> Column:
    """Hash of a row: each value as ``<bytes>:<text>``, or ``-`` if null, one after the other."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to when it is hashed with its siblings, level by level."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings_hash(proof: str) -> Column:
    """One hash over all siblings of a proof, left to right and from the leaf up."""
    every = F.aggregate(proof, F.lit(""), lambda text, step: F.concat(text, step.before, step.after))
    return F.sha2(every, 256)


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], home: str) -> DataFrame:
    """``df`` with ``place``, from 0 up within each group by ``order``, and ``size``, the rows of the group.

    The rows are sorted in ranges; only one count per range and group is added up.
    """
    by = [*group, *order]
    ranged = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    ranged = write_and_read(ranged, home).withColumn("_range", F.shiftright("_at", 33))
    runs = ranged.groupBy("_range", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    runs = runs.select(
        F.col("_range").alias("_r"),
        *[F.col(g).alias(f"_{g}") for g in group],
        (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    same = F.col("_range") == F.col("_r")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    placed = ranged.join(sized_broadcast(runs), same)
    return placed.select(*df.columns, (F.col("_at") + F.col("_shift")).alias("place"), "size")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has more than one node: children by slot, and their hash."""
    slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("node"))).alias(s) for i, s in enumerate(SLOTS)]
    parents = nodes.where("size > 1").withColumn("parent", F.expr(f"place div {FANOUT}")).groupBy("tree", "parent")
    return parents.agg(F.expr(f"(max(size) + {FANOUT - 1}) div {FANOUT}").alias("size"), *slots).select(
        "tree", F.col("parent").alias("place"), "size", *SLOTS, F.sha2(F.concat_ws("", *SLOTS), 256).alias("node")
    )


def _children(parents: DataFrame) -> DataFrame:
    """Each child of parents that know their proof, with its own: the siblings around it, then the parent's."""

    def joined(some: list[str]) -> Column:
        return F.concat_ws("", *some)

    steps = [
        F.struct(
            F.lit(i).cast("long").alias("slot"),
            F.col(s).alias("node"),
            F.struct(joined(SLOTS[:i]).alias("before"), joined(SLOTS[i + 1 :]).alias("after")).alias("step"),
        )
        for i, s in enumerate(SLOTS)
    ]
    children = parents.withColumn("child", F.explode(F.array(*steps))).where("child.node is not null")
    place = F.col("place") * FANOUT + F.col("child.slot")
    proof = F.concat(F.array("child.step"), F.col("proof"))
    return children.select("tree", place.alias("place"), "top", proof.alias("proof"))


def hash_trees(leaves: DataFrame, home: str) -> tuple[list[DataFrame], DataFrame]:
    """Inner levels, lowest first, and the root of every tree of ``leaves`` (tree, place, size, node)."""
    levels, nodes = [], leaves
    roots = [leaves.where("size = 1").select("tree", "node")]
    width = leaves.agg(F.max("size")).first()[0] or 0
    while width > 1:
        nodes = write_and_read(_parents(nodes), f"{home}/level_{len(levels)}")
        levels.append(nodes)
        roots.append(nodes.where("size = 1").select("tree", "node"))
        width = -(-width // FANOUT)
    every = roots[0]
    for some in roots[1:]:
        every = every.unionByName(some)
    return levels, every


def proofs(levels: list[DataFrame], tops: DataFrame, home: str) -> DataFrame:
    """Proof and root of every leaf that has a parent, from the roots (tree, top, proof) down."""
    below = None
    for depth, parents in reversed(list(enumerate(levels))):
        known = parents.where("size = 1").select("tree", "place").join(tops, "tree").select("tree", "place", "top", "proof")
        if below is not None:
            known = known.unionByName(below)
        below = _children(parents.join(known, ["tree", "place"]))
        if depth:
            below = write_and_read(below, f"{home}/proofs_{depth}")
    return below


def merkle_manifest(
    docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source", carry: Sequence[str] = ()
) -> DataFrame:
    """``key`` and ``carry`` of every row with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the hash of ``fields``, ``subroot`` that of the row's group
    and ``root`` that of all.  ``proof`` lists the siblings before and after
    the row's node on every level up to the root; ``folded_root`` checks it.
    Null is a group and a key of its own and comes first.  Rows with the same
    key are ordered by their leaf, and each is a leaf.
    """
    home = f"{shared_dir(docs.sparkSession)}/corpus/merkle_manifest"
    rows = docs.select(
        F.col(group).alias("group"),
        F.col(key).alias("key"),
        row_hash(*fields).alias("node"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry]).alias("carried"),
    )
    rows = numbered(rows, ["group"], ["key", "node"], f"{home}/rows")
    groups = numbered(rows.where("place = 0").select("group"), [], ["group"], f"{home}/groups")
    heads = groups.select(F.col("group").alias("_group"), F.col("place").alias("tree"))
    rows = rows.join(sized_broadcast(heads), F.col("group").eqNullSafe(F.col("_group")))
    leaves = write_and_read(rows.select("tree", "place", "size", "node", "key", "carried"), f"{home}/leaves")

    levels, subroots = hash_trees(leaves.select("tree", "place", "size", "node"), f"{home}/groups_up")
    subroots = write_and_read(subroots, f"{home}/subroots")
    total = F.lit(subroots.count()).cast("long")
    one = F.lit(0).cast("long").alias("tree")
    upper_levels, root = hash_trees(
        subroots.select(one, F.col("tree").alias("place"), total.alias("size"), "node"), f"{home}/root_up"
    )
    root = root.first()
    root = F.lit(None if root is None else root["node"]).cast("string")

    tops = subroots.select("tree", F.col("node").alias("top"), F.array().cast(NO_PROOF).alias("proof"))
    if upper_levels:
        start = subroots.sparkSession.range(1).select(one, root.alias("top"), F.array().cast(NO_PROOF).alias("proof"))
        above = proofs(upper_levels, start, f"{home}/root_down").select(F.col("place").alias("tree"), "proof")
        tops = tops.drop("proof").join(above, "tree")
    tops = write_and_read(tops, f"{home}/tops")

    proved = leaves.where("size = 1").join(tops, "tree")
    if levels:
        below = proofs(levels, tops, f"{home}/groups_down")
        proved = proved.unionByName(leaves.join(below, ["tree", "place"]))
    return proved.select(
        F.col("key").alias(key),
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        root.alias("root"),
        "proof",
        *[F.col(f"carried.{c}").alias(c) for c in carry],
    )
