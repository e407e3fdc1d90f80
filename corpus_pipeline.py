"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept and returns documents
with the same columns; the last returns the pieces of the training sequences.
Between stages the documents are written and read again, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracarbon.llm.mixing import mix_sources
from terracarbon.llm.near_duplicates import near_duplicates
from terracarbon.llm.packing import pack_documents
from terracarbon.llm.repeated_passages import repeated_passages
from terracarbon.llm.toxicity import fit_toxicity_model, score_toxicity
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

# Bytes of a passage of about fifty words.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, judged by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity_model(docs, labels)
    # The training texts are gone by now; their memory would stay with this process through all later stages.
    pa.default_memory_pool().release_unused()
    scored = score_toxicity(docs, model, into="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, and one row of repeated rows."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; a document of nothing else goes."""
    cut = repeated_passages(docs, length=PASSAGE_BYTES, as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of a mixture that damps the largest sources."""
    return mix_sources(docs).orderBy("mix_slot", "mix_offset").select(*docs.columns)


def with_written_position(docs: DataFrame) -> DataFrame:
    """Add ``_position``, the place from 0 up at which a row of a sorted, written table was written.

    Spark may read files in any order, but their names number the parts of the sort.
    """
    marked = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = marked.groupBy("_file").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(F.length("_file"), "_file")) - F.col("_n")
    placed = marked.join(F.broadcast(files.select("_file", before.alias("_before"))), "_file")
    return placed.select(*docs.columns, (F.col("_before") + F.col("_row")).alias("_position"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their place in training sequences, which follow the mixture."""
    return pack_documents(with_written_position(docs), position="_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{shared_dir(spark)}/corpus/pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
