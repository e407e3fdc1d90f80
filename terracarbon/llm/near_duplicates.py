"""Near duplicates by an exact n-gram Jaccard join with rare-first prefix filtering.

Each text is its set of word shingles.  Equal sets are collapsed into one
class first.  Within a set shingles are ordered from rare to frequent; two
sets of sizes n and m with similarity t or more must then share one of their
first n - ceil(t n) + 1 and m - ceil(t m) + 1 shingles, so only those prefixes
are joined.  Pairs are dropped early if their lengths differ too much, if too
few shingles remain after the shared position, or if the counts of shingles in
hashed parts of the sets differ too much; what is left is compared once.

A group of many near copies has far more links than it takes to connect it,
so pairs are formed in turns.  At first each class is compared with one other
that it shares prefix shingles with.  Classes that are not connected to the
others under their shingles by then try another partner a few times.  In the
end all pairs are formed that still lie in different components, so no link is
missed that could connect two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracarbon.llm.byte_text import mix
from terracarbon.llm.shingles import shingle_sets
from terracarbon.operators.components import connected_components
from terracarbon.operators.lookup import sized_broadcast
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

# Shingles are counted by this many leading bits of their hash.
COUNT_BITS = 18
# How often a class is compared with a single partner before all its pairs are formed.
TURNS = 3
# Hashed parts of a set whose counts are compared before the sets are.
_PARTS = 512


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def _signature(shingles: np.ndarray) -> np.uint64:
    """Hash of a set; the sets of two texts are taken as equal if it is."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return mix(mix(shingles + places * np.uint64(0x9E3779B97F4A7C15)).sum(keepdims=True, dtype=np.uint64))[0]


def shingle_counts(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many sets hold a shingle of each hash bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            sets = shingle_sets(batch.column(0), size)
            while some := list(islice(sets, 1000)):
                buckets = np.concatenate(some) >> np.uint64(64 - COUNT_BITS)
                counts += np.bincount(buckets.astype(np.int64), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": found.astype(np.int32), "n": counts[found]})

    parts = docs.select(F.col(text)).mapInArrow(count, "bucket int, n long")
    total = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[total["bucket"].to_numpy()] = total["n"].to_numpy()
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _some_at_a_time(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Keys and shingle sets of up to 500 rows (key, text), so that the sets of a whole batch never stand in memory."""
    for batch in batches:
        sets = shingle_sets(batch.column(1), size)
        for at in range(0, batch.num_rows, 500):
            keys = batch.column(0).slice(at, 500)
            yield keys, list(islice(sets, len(keys)))


def _described(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per row (key, text): shingles, signature, rare-first prefix, shingles per hashed part, and which of these are odd."""
    table = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = table.value
        for keys, sets in _some_at_a_time(batches, size):
            prefixes, parts, odd = [], [], []
            for shingles in sets:
                n = len(shingles)
                order = np.lexsort((shingles, frequency[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))
                prefixes.append(_as_long(shingles[order[: n + (-percent * n // 100) + 1 if n else 0]]))
                counts = np.bincount((shingles % np.uint64(_PARTS)).astype(np.int64), minlength=_PARTS)
                parts.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                odd.append(np.packbits(counts % 2 == 1).view(np.int64))
            signatures = _as_long(np.array([_signature(s) for s in sets], np.uint64))
            columns = [keys, pa.array([len(s) for s in sets], pa.int64()), pa.array(signatures, pa.int64())]
            columns += [_lists(prefixes, pa.int64()), pa.array(parts, pa.binary()), _lists(odd, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "class", "prefix", "parts", "odd"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(describe, f"key {kind}, n long, class long, prefix array<long>, parts binary, odd array<long>")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    """Signature and shingles of each row (key, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _some_at_a_time(batches, size):
            signatures = _as_long(np.array([_signature(s) for s in sets], np.uint64))
            shingles = _lists([_as_long(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(signatures, pa.int64()), shingles], ["class", "shingles"])

    return docs.mapInArrow(read, "class long, shingles array<long>")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """100 |A & B| >= percent |A | B| holds from this overlap on."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _possible(x: str, y: str, percent: int) -> Column:
    """Length and positional filter for two prefix rows (n, position) that share a shingle."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    lengths = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    # The longest common part after this position bounds the overlap if the shingle is the first they share.
    rest = F.least(n - F.col(f"{x}.position"), m - F.col(f"{y}.position"))
    return lengths & (rest >= _needed(n, m, percent))


def _alike_in_odd_parts(x: str, y: str, percent: int) -> Column:
    """The suffix filter within a join: a part that is odd in one set only holds a shingle that the other lacks."""
    differ = [F.bit_count(F.col(f"{x}.odd")[i].bitwiseXOR(F.col(f"{y}.odd")[i])) for i in range(_PARTS // 64)]
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return sum(differ[1:], differ[0]) <= n + m - 2 * _needed(n, m, percent)


def _alike_in_parts(pairs: DataFrame, sets: DataFrame, percent: int, home: str) -> DataFrame:
    """Suffix filter: pairs (a, b, ...) whose counts per hashed part differ by no more than their links allow."""

    @F.arrow_udf("int")
    def apart(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, _PARTS).astype(np.int32) for c in (a, b))
        return pa.array(np.abs(x - y).sum(axis=1, dtype=np.int32))

    pairs = write_and_read(pairs, f"{home}/candidates")
    wanted = sized_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct())
    sides = sets.select("class", "n", "parts").join(wanted, "class", "left_semi").dropDuplicates(["class"])
    both = pairs.join(sides.toDF("a", "n_a", "parts_a"), "a").join(sides.toDF("b", "n_b", "parts_b"), "b")
    n, m = F.col("n_a"), F.col("n_b")
    return both.where(apart("parts_a", "parts_b") <= n + m - 2 * _needed(n, m, percent)).select(*pairs.columns)


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int, home: str) -> DataFrame:
    """The pairs of classes (a, b) whose whole sets are similar enough; only their texts (key, text) are read."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    pairs = write_and_read(pairs.select("a", "b"), f"{home}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sources = classes.select("class", "key").join(wanted, "class").select(F.col("key").alias("_wanted")).distinct()
    # While the wanted keys are few enough to send around, the other texts are dropped where they are read.
    sources = sized_broadcast(write_and_read(sources, f"{home}/wanted"))
    texts = texts.join(sources, F.col("key").eqNullSafe(F.col("_wanted")), "left_semi")
    # Repeated rows go while the texts still lie together by key, so the sets need no shuffle of their own.
    texts = texts.withColumn("_text", F.xxhash64("text")).dropDuplicates(["key", "_text"]).drop("_text")
    full = write_and_read(_whole_sets(texts, size), f"{home}/shingles")
    compared = pairs.join(full.toDF("a", "shingles_a"), "a").join(full.toDF("b", "shingles_b"), "b")
    return write_and_read(compared.where(linked("shingles_a", "shingles_b")).select("a", "b").distinct(), f"{home}/links")


def _apart(met: DataFrame, found: DataFrame | None, turn: int) -> DataFrame:
    """Prefix rows of shingles whose classes are not all connected.

    They get their ``component``, the ``main`` component under the shingle and
    a ``partner`` in it, another one each turn.  ``found`` has the components
    (node, component) so far; a class that it lacks is its own.
    """
    placed = met.withColumn("component", F.col("class"))
    if found is not None:
        placed = met.join(sized_broadcast(found), F.col("class") == F.col("node"), "left").drop("node")
        placed = placed.withColumn("component", F.coalesce("component", "class"))
    partner = F.min_by(F.struct("class", "n", "position"), F.xxhash64("class", F.lit(turn))).alias("partner")
    groups = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"), partner)
    main = F.min_by(F.struct(F.col("component").alias("main"), "partner"), F.struct(-F.col("size"), "component")).alias("m")
    mains = groups.groupBy("shingle").agg(F.count("*").alias("groups"), main).where("groups > 1")
    return placed.join(mains.select("shingle", "m.*"), "shingle")


def _joined(found: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components (node, component) of what ``found`` already connects and the new ``links`` (a, b)."""
    return connected_components(links if found is None else links.unionByName(found.toDF("a", "b")))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The key of every row with ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a component is what links reach,
    named by its smallest key.  A null or wordless text has no shingles and
    stands alone.  Repeated rows and repeated keys are texts of their own.
    """
    home = f"{shared_dir(docs.sparkSession)}/corpus/near_duplicates"
    counts = shingle_counts(docs, text, size)
    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = write_and_read(_described(keyed, size, percent, counts), f"{home}/sets")

    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "n", "prefix", "odd")).alias("s")
    classes = write_and_read(sets.where("n > 0").groupBy("class").agg(first).select("class", "s.*").drop("unnamed"), f"{home}/classes")
    rows = classes.select("class", "n", F.posexplode("prefix").alias("position", "shingle"))
    shared = rows.groupBy("shingle").count().where("count > 1").drop("count")
    met = write_and_read(rows.join(shared, "shingle"), f"{home}/prefixes")

    found = None
    for turn in range(TURNS):
        row = F.struct("class", "n", "position").alias("own")
        stars = _apart(met, found, turn).where("component != main").select(row, "partner")
        stars = stars.where(_possible("own", "partner", percent))
        stars = stars.groupBy(F.col("own.class").alias("a"), F.col("partner.class").alias("b")).count()
        stars = _alike_in_parts(stars, sets, percent, f"{home}/turn_{turn}")
        stars = stars.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        found = _joined(found, _linked(stars, classes, keyed, size, percent, f"{home}/turn_{turn}"))

    # Classes outside the main component under a shingle meet those in it, and each other.
    apart = write_and_read(_apart(met, found, TURNS).drop("partner"), f"{home}/apart")
    row = F.struct("class", "n", "position", "component", "main", "odd")
    apart = apart.join(classes.select("class", "odd"), "class").select("shingle", row.alias("y"))
    outside = apart.where("y.component != y.main").withColumnRenamed("y", "x")
    once = F.expr("x.component != y.component and (y.component = y.main or x.class < y.class)")
    likely = _possible("x", "y", percent) & _alike_in_odd_parts("x", "y", percent)
    rest = outside.join(apart, "shingle").where(once & likely)
    rest = rest.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
    rest = _alike_in_parts(rest, sets, percent, f"{home}/rest")
    components = _joined(found, _linked(rest, classes, keyed, size, percent, f"{home}/rest"))

    named = classes.select("class", "key").join(components.toDF("class", "component"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    names = named.groupBy("component").agg(F.min("key").alias("name"))
    named = write_and_read(named.join(names, "component").select("class", "name"), f"{home}/names")
    # A text without words is a component of its own.
    own = sets.where("n = 0").select("key", "n", F.col("key").alias("name"))
    members = sets.where("n > 0").join(named, "class").select("key", "n", "name").unionByName(own)
    return members.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("name", "key").alias("component_id")
    )


def run_near_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate component of every document, at 90 % of three-word shingles."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, size=3, percent=90)
