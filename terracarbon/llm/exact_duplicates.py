"""Exact duplicates by progressive refinement.

Texts are equal if they are the same once white space is deleted.  They are
split into ever finer groups: first by length and by a hash of their first
characters, then by a hash of everything.  A text that is alone after the
first step is never read to its end again; only texts of groups that survive
it are hashed in full.

No group is brought together in one task.  Every group is counted in parts,
the parts are added up, and the answer goes back to the parts, so a text that
makes up a third of the corpus costs no more than any other third.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracarbon.operators.lookup import is_small
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Characters that the first hash covers.
PREFIX = 256


def without_white_space(text: str) -> Column:
    """The text with every blank and every character from tab to carriage return deleted; null gives ''."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _hashed_in_full(docs: DataFrame, key: str, text: str, carry: Sequence[str], home: str) -> DataFrame:
    """A row per text: key, size, ``carry``, and the hash of all of it where length and prefix are shared."""
    bare = without_white_space(text)
    sketch = {"_length": F.octet_length(bare), "_prefix": F.xxhash64(F.substring(bare, 1, PREFIX))}
    shared = docs.select(*[c.alias(name) for name, c in sketch.items()]).groupBy(*sketch).count().where("count > 1")
    shared = write_and_read(shared.select(F.col("_length").alias("length"), F.col("_prefix").alias("prefix")), f"{home}/shared")
    own = docs.select(
        F.col(key).alias("key"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry]).alias("carried"),
        bare.alias("bare"),
        *[c.alias(name) for name, c in sketch.items()],
    )
    digest = F.sha2("bare", 256)
    if is_small(shared):
        same = (F.col("_length") == F.col("length")) & (F.col("_prefix") == F.col("prefix"))
        own = own.join(F.broadcast(shared), same, "left")
        digest = F.when(F.col("length").isNotNull(), digest)
    # Too many shared beginnings to send around: hashing every text is cheaper than shuffling the texts.
    own = own.select(F.monotonically_increasing_id().alias("row"), "key", "n_chars", "carried", digest.alias("digest"))
    return write_and_read(own, f"{home}/texts")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Every row's ``key`` and ``carry`` columns with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the one with the most characters stays, then the smallest
    key (null last).  Exactly one row of a group is ``kept``, also if rows are
    repeated; ``keep_id`` is its key.  Null and empty texts and texts of white
    space only are all equal.  Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    rows = _hashed_in_full(docs, key, text, carry, f"{shared_dir(spark)}/corpus/exact_duplicates")
    carried = [F.col(f"carried.{c}").alias(c) for c in carry]

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.where("digest is not null").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    best = F.struct((-F.col("n_chars")).alias("size"), F.col("key").isNull().alias("unnamed"), "key", "row")
    counted = grouped.groupBy("digest", "part").agg(F.min(best).alias("best"), F.count("*").alias("n"))
    groups = counted.groupBy("digest").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    answers = counted.select("digest", "part").join(groups, "digest")
    judged = grouped.join(answers, ["digest", "part"]).select(
        F.col("key").alias(key),
        F.col("best.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        *carried,
    )
    alone = rows.where("digest is null").select(
        F.col("key").alias(key),
        F.col("key").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        *carried,
    )
    return judged.unionByName(alone)


def run_exact_duplicates(spark, root: str) -> DataFrame:
    """Which document stands for each document, with the hash of its text without white space."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(without_white_space("text"), 256))
    return exact_duplicates(docs, carry=["text_sha256"])


# Equal texts share a hash; the largest, then the first, stays.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), judged AS (
    SELECT doc_id, text_sha256, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM judged
"""
