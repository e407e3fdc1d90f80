"""Remove every passage of a given length that stands anywhere else in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place, in the same text or another one.

A suffix order of the whole corpus would put equal strings side by side, but
building it one column at a time takes as many passes over the corpus as the
longest text has bytes.  Here equal strings meet through anchors instead: the
anchor of a string is its part of fixed length with the smallest hash, so two equal
strings have the same anchor at the same distance.  Neighbouring strings
mostly share their anchor and form a span.  Spans that occur twice as a whole
are repeated throughout; only spans that share an anchor but differ have their
strings compared one by one.  Every comparison is a grouping by a hash, so no
task holds all places of a frequent passage, and all texts count in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.llm.byte_text import in_parts, mix, prefix_hashes, slices, span_hashes, text_buffer
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

def _gram(length: int) -> int:
    """Length of an anchor: long enough that strings which merely share a common line have different ones."""
    return max(1, length * 3 // 5)


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from running minima within blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def spans(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Spans of neighbouring strings with one anchor: text, first start, number of starts, anchor and span hash."""
    nothing = np.zeros(0, np.int64)
    empty = {"text": nothing, "start": nothing, "starts": nothing, "anchor": nothing, "span": nothing}
    if len(data) < length:
        return empty
    sums, gram = prefix_hashes(data), _gram(length)
    places = np.arange(len(data) - gram + 1)
    grams = span_hashes(sums, places, places + gram)
    # Hash above, place below: the smallest value also tells where it is, and ties go to the first place.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    anchor = (_smallest_in_windows(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[owner + 1])
    if not len(starts):
        return empty
    anchor = anchor[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    many = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], anchor[first]
    # Equal bytes with the anchor at the same distance.
    whole = mix(span_hashes(sums, begin, begin + many - 1 + length) + (at - begin).astype(np.uint64))
    return {
        "text": owner[begin],
        "start": begin - offsets[owner[begin]],
        "starts": many,
        "anchor": grams[at].view(np.int64),
        "span": whole.view(np.int64),
    }


def _find_spans(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column = batch.column(0).to_numpy(), batch.column(1)
            data, offsets = text_buffer(column)
            for a, b in slices(offsets):
                found = spans(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                text = found.pop("text")
                yield pa.record_batch({"row": row[a:b][text]} | found)

    return find


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, as_text: bool = False
) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    With ``as_text``, ``kept`` is text less the rest of any character that a
    cut went through, as ``without_partial_characters`` makes it of the bytes.

    Texts are judged as UTF-8 bytes on the input as it stands: all places of a
    repeated passage go, and overlapping ones count.  A null text is empty.
    ``n_spans`` counts maximal removed runs.  Repeated rows are repeated text.
    Columns with the names added are replaced.
    """
    home = f"{shared_dir(docs.sparkSession)}/corpus/repeated_passages"
    # Rows with one key and one text are alike in all that follows, so this names a row.
    row = F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))
    plain = docs.where(F.octet_length(text) >= length).select(row.alias("row"), F.col(text).alias("text"))
    found = plain.mapInArrow(_find_spans(length), "row long, start long, starts long, anchor long, span long")
    found = write_and_read(found, f"{home}/spans")

    one = F.min(F.struct("row", "start", "starts")).alias("one")
    distinct = found.groupBy("anchor", "span").agg(F.count("*").alias("times"), one)
    distinct = write_and_read(distinct, f"{home}/distinct")
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    unlike = distinct.join(shared, "anchor", "left_semi")

    # Strings of the spans that share an anchor with a different span, as one hash each.
    asked = unlike.groupBy(F.col("one.row").alias("row")).agg(
        F.collect_list(F.struct("span", F.col("one.start").alias("start"), F.col("one.starts").alias("starts"))).alias("asked")
    )

    @F.arrow_udf("array<struct<span:long,hashes:array<long>>>")
    def string_hashes(column: pa.Array, wanted: pa.Array) -> pa.Array:
        return in_parts(hash_some, column, wanted, rows=100)

    def hash_some(column: pa.Array, wanted: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)
        out = []
        for i, request in enumerate(wanted.to_pylist()):
            sums = prefix_hashes(data[offsets[i] : offsets[i + 1]])
            answers = []
            for r in request:
                at = np.arange(r["start"], r["start"] + r["starts"])
                answers.append({"span": r["span"], "hashes": span_hashes(sums, at, at + length).view(np.int64)})
            out.append(answers)
        return pa.array(out, pa.list_(pa.struct([("span", pa.int64()), ("hashes", pa.list_(pa.int64()))])))

    strings = (
        plain.dropDuplicates(["row"])
        .join(asked, "row")
        .select(F.explode(string_hashes("text", "asked")).alias("s"))
        .select("s.span", F.posexplode("s.hashes").alias("place", "string"))
    )
    strings = write_and_read(strings, f"{home}/strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    places = strings.join(again, "string", "left_semi").groupBy("span").agg(F.collect_set("place").alias("places"))

    # A span found twice is repeated throughout; of the others, only the strings found elsewhere.
    whole = distinct.where("times > 1").select("span", F.lit(None).cast("array<int>").alias("places"))
    partly = places.join(whole, "span", "left_anti")
    removed = found.join(whole.unionByName(partly), "span")
    removed = removed.groupBy("row").agg(F.collect_list(F.struct("start", "starts", "places")).alias("_removed"))
    # Written before the texts are shuffled to meet it, so that the two never fill the disks together.
    removed = write_and_read(removed, f"{home}/removed")

    @F.arrow_udf(f"struct<kept:{'string' if as_text else 'binary'},n_bytes:long,n_removed:long,n_spans:long>")
    def cut(column: pa.Array, cuts: pa.Array) -> pa.Array:
        return in_parts(cut_some, column, cuts)

    def cut_some(column: pa.Array, cuts: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)
        out = []
        for i in range(len(column)):
            part = data[offsets[i] : offsets[i + 1]]
            edges = np.zeros(len(part) + 1, np.int64)
            for c in cuts[i].as_py() or ():
                if c["places"] is None:
                    edges[c["start"]] += 1
                    edges[c["start"] + c["starts"] - 1 + length] -= 1
                else:
                    at = c["start"] + np.array(c["places"], np.int64)
                    edges[at] += 1
                    edges[at + length] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = part[~gone].tobytes()
            out.append((kept.decode("utf-8", "ignore") if as_text else kept, len(part), int(gone.sum()), runs))
        names = ["kept", "n_bytes", "n_removed", "n_spans"]
        kinds = [pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    own = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    matched = docs.select(*own).withColumn("_row", row).join(removed.withColumnRenamed("row", "_row"), "_row", "left")
    return matched.withColumn("_cut", cut(F.col(text), F.col("_removed"))).select(*own, "_cut.*")


@F.arrow_udf(T.StringType())
def without_partial_characters(kept: pa.Array) -> pa.Array:
    """UTF-8 text of the bytes, less the rest of any character that a cut went through."""
    return in_parts(lambda some: pa.array([b.decode("utf-8", "ignore") for b in some.to_pylist()], pa.string()), kept)


def run_repeated_passages(spark, root: str) -> DataFrame:
    """What is left of every document once all passages of 400 bytes that stand elsewhere are gone."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2(F.col("kept"), 256).alias("kept_sha256"),
        without_partial_characters("kept").alias("text"),
    )
