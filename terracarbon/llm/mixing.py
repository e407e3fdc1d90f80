"""Interleave sources to target weights with less than one block of deviation.

Every source is cut into blocks of equal size.  Block j of a source with
weight w may run from slot floor(j / w) and must run before slot
ceil((j + 1) / w).  Giving each slot to the open block with the earliest
deadline meets all deadlines, so after any number of slots each source is
within one block of its share: the proportional-fairness schedule.

Only the blocks are scheduled in sequence, from the number each source has:
some microseconds and eight bytes per block.  Rows are numbered within small
hash ranges and look up the slot of their block.
"""

from __future__ import annotations

import math
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

# Weights are held as whole parts, at most two to this power in all, so that no rounding adds up over the blocks.
PART_BITS = 62
# Blocks whose slots are kept in one row.
STRETCH = 1024


def block_slots(weights: list[float | None], blocks: list[int]) -> list[array]:
    """The slot of every block of every source, by earliest deadline first.

    Once a source runs dry its slots stay empty.  Sources without a positive
    weight have no share beside the others: they follow after them, in equal shares.
    """
    shares = [w if w is not None and math.isfinite(w) and w > 0 else 0.0 for w in weights]
    slots = [array("q", bytes(8 * n)) for n in blocks]
    weighted = [i for i, w in enumerate(shares) if w]
    end = _schedule(weighted, shares, slots, 0)
    _schedule([i for i, w in enumerate(shares) if not w], [1.0] * len(shares), slots, end)
    return slots


def _schedule(sources: list[int], weights: list[float], slots: list[array], start: int) -> int:
    """Fill in the slots of these sources from ``start`` on; returns the first slot after them."""
    scale = PART_BITS - len(sources).bit_length() - max((math.frexp(weights[i])[1] for i in sources), default=0)
    # At least one part per block, so that the last slot stays a long.
    parts = {i: max(len(slots[i]), int(math.ldexp(weights[i], scale))) for i in sources}
    whole = sum(parts.values())
    turns = dict.fromkeys(sources, 0)
    waiting = [(0, i) for i in sources if len(slots[i])]
    heapify(waiting)
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            heappush(ready, (-(-(turns[i] + 1) * whole // parts[i]), i))
        i = heappop(ready)[1]
        slots[i][turns[i]] = start + slot
        turns[i] += 1
        slot += 1
        if turns[i] < len(slots[i]):
            heappush(waiting, (turns[i] * whole // parts[i], i))
    return start + slot


def _slot_table(spark: SparkSession, target: DataFrame, block_size: int) -> DataFrame:
    """(source, size, weight) as (_source, _stretch, _slots): the slots of each STRETCH blocks of a source."""
    sources = target.select("source", "size", F.col("weight").cast("double")).orderBy("source").collect()
    # A row without length may start where its source ends.
    slots = block_slots([s["weight"] for s in sources], [s["size"] // block_size + 1 for s in sources])
    rows = [
        (source["source"], at // STRETCH, own[at : at + STRETCH].tolist())
        for source, own in zip(sources, slots, strict=True)
        for at in range(0, len(own), STRETCH)
    ]
    names, stretches, lists = zip(*rows, strict=True) if rows else ((), (), ())
    columns = [pa.array(names, pa.string()), pa.array(stretches, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
    return spark.createDataFrame(pa.table(columns, ["_source", "_stretch", "_slots"]))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    keys: tuple[str, ...] = ("doc_id", "text"),
    size: Column | None = None,
    weights: DataFrame | None = None,
    tempering: float = 0.5,
    block_size: int = 100_000,
    range_rows: int = 200_000,
) -> DataFrame:
    """Add ``mix_block``, ``mix_slot`` and ``mix_offset`` to every row; sort by the last two to read the mixture.

    Within a source rows follow a hash of ``keys``, so a block is a random part
    of its source.  A row's ``size`` is the length of its ``text`` unless given
    (null: 0), and a block is ``block_size`` of them.  A row belongs to the
    block in which it starts, ``mix_offset`` into its source.
    Once a source runs dry its slots stay empty and the others go on in their
    proportions.  A null source counts as the empty name.
    ``weights`` has one row (source, weight) per source; one without a positive
    weight follows after all others.  By default a source's weight is its size
    to the power ``tempering``, which damps the largest.
    Columns with the names added are replaced.
    """
    rows = docs.drop("mix_block", "mix_slot", "mix_offset").withColumns(
        {
            "_source": F.coalesce(F.col(source).cast("string"), F.lit("")),
            "_size": F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long"),
            "_order": F.xxhash64(*keys),
        }
    )
    ranges = max(64, -(-docs.count() // range_rows))
    # Equal stretches of the hash's range, in its order.
    rows = rows.withColumn("_range", F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * ranges).cast("int"))
    sums = rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_chars"))
    spark = docs.sparkSession
    sums = write_and_read(sums, f"{shared_dir(spark)}/corpus/source_ranges")

    sizes = sums.groupBy(F.col("_source").alias("source")).agg(F.sum("_chars").alias("size"))
    if weights is None:
        target = sizes.select("source", "size", F.pow(F.greatest("size", F.lit(1)), F.lit(tempering)).alias("weight"))
    else:
        target = sizes.join(weights.select("source", "weight").dropDuplicates(["source"]), "source", "left")

    before = F.sum("_chars").over(Window.partitionBy("_source").orderBy("_range")) - F.col("_chars")
    starts = sums.select("_source", "_range", before.alias("_start"))
    running = Window.partitionBy("_source", "_range").orderBy("_order", *keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(running), F.lit(0))).join(starts, ["_source", "_range"])
    placed = placed.withColumn("mix_offset", F.col("_start") + F.col("_inside"))
    placed = placed.withColumn("mix_block", F.floor(F.col("mix_offset") / block_size).cast("long"))
    placed = placed.withColumn("_stretch", F.floor(F.col("mix_block") / STRETCH).cast("long"))
    placed = placed.join(F.broadcast(_slot_table(spark, target, block_size)), ["_source", "_stretch"])
    slot = F.get("_slots", F.pmod("mix_block", F.lit(STRETCH)).cast("int"))
    own = [c for c in docs.columns if c not in ("mix_block", "mix_slot", "mix_offset")]
    return placed.withColumn("mix_slot", slot).select(*own, "mix_block", "mix_slot", "mix_offset")


def run_mixing(spark, root: str) -> DataFrame:
    """Place of every document in a mixture whose sources are weighted by the square root of their size."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    # The texts themselves stay out of the shuffle.
    sized = docs.select("doc_id", "source", F.length("text").cast("long").alias("n_chars"), F.xxhash64("text").alias("_text"))
    return mix_sources(sized, keys=("doc_id", "_text"), size=F.col("n_chars")).drop("_text")
