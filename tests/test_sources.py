"""Readers, writers and small column helpers on hand-made rows."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.functions.columns import class_suffix, clean_names, snake_case
from terracarbon.operators.lookup import lookup_join
from terracarbon.operators.summaries import weighted_mean
from terracarbon.sources import files
from terracarbon.sources.files import read_csv, read_delivery, write_and_read, write_csv


def test_csv_round_trip_keeps_nulls_and_blanks(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([("a, b", 1.5), (None, None), ("", 2.0)], schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, schema).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [(r.k, r.v) for r in back] == [("", 2.0), ("a, b", 1.5), (None, None)]


def test_null_tokens_read_as_null_and_other_text_stays_exact(spark, tmp_path):
    # Made-up survey export with every null token and a label with a trailing space.
    path = tmp_path / "survey.csv"
    path.write_text('id,ag_class,n\n1,NoData,46\n2,NA,\n3," ",NA\n4,Row Crop ,12.5\n5,,x\n')
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("ag_class", T.StringType()), T.StructField("n", T.DoubleType())]
    )
    rows = sorted(read_delivery(spark, str(path), schema).collect())
    assert [(r.id, r.ag_class, r.n) for r in rows] == [
        (1, None, 46.0),
        (2, None, None),
        (3, None, None),
        (4, "Row Crop ", 12.5),
        (5, None, None),
    ]


def test_delivery_keeps_odd_text_and_finds_columns_by_name(spark, tmp_path):
    # Made-up lookup files: byte-order mark, swapped columns, quotes, commas, line breaks and outer blanks.
    schema = T.StructType([T.StructField("evt", T.StringType()), T.StructField("n_category", T.StringType())])
    path = tmp_path / "lookup.csv"
    text = '\ufeffN-Category,ignored,EVT\n"a, ""b""",1," Oak "\n,2,"two\nlines"\nNA,3,"r\r\nn"\n"NA",4,Écluse\n'
    path.write_bytes(text.encode())
    rows = {(r.evt, r.n_category) for r in read_delivery(spark, str(path), schema, ["NA"]).collect()}
    assert rows == {(" Oak ", 'a, "b"'), ("two\nlines", ""), ("r\r\nn", None), ("Écluse", None)}
    with pytest.raises(ValueError, match="no column for other"):
        read_delivery(spark, str(path), T.StructType([T.StructField("other", T.StringType())]))


def test_csv_copy_keeps_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([(1, "two\nlines"), (2, 'a "b", c'), (3, None), (4, " ")], "k INT, v STRING")
    path = write_csv(df, str(tmp_path / "out"))
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_header_cleaning(spark):
    assert snake_case("\\ufeffOBJECTID".encode().decode("unicode_escape")) == "objectid"
    assert snake_case("Reclass 16") == "reclass_16"
    assert snake_case("1st col") == "x1st_col"
    assert snake_case("W_Total MT/ha") == "w_total_mt_ha"
    df = spark.createDataFrame([(1, 2)], "`Point ID` INT, `Soc0-30` INT")
    assert clean_names(df).columns == ["point_id", "soc0_30"]
    assert class_suffix("Row Crop") == "row_crop"


def test_weighted_mean_is_null_when_a_value_is_null(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 3.0, 3.0), ("b", None, 1.0), ("b", 2.0, 1.0)], "g STRING, v DOUBLE, w DOUBLE")
    got = {r.g: r.m for r in df.groupBy("g").agg(weighted_mean("v", "w").alias("m")).collect()}
    assert got == {"a": 2.5, "b": None}


def test_lookup_join_broadcasts_a_small_lookup(spark):
    big = spark.range(100).select(F.col("id").alias("k"))
    lut = spark.createDataFrame([(1, "one"), (2, "two")], "key BIGINT, name STRING")
    joined = lookup_join(big, lut, F.col("k") == F.col("key"))
    joined.createOrReplaceTempView("lookup_plan")
    plan = spark.sql("EXPLAIN SELECT * FROM lookup_plan").first()[0]
    assert "BroadcastHashJoin" in plan
    assert joined.where(F.col("name").isNotNull()).count() == 2 and joined.count() == 100


def test_large_delivery_is_split_unless_a_field_holds_a_line_break(spark, tmp_path, monkeypatch):
    """Made-up deliveries with a byte-order mark, Windows line ends and quoted commas and quotes."""
    monkeypatch.setattr(files, "LARGE_CSV", 1000)
    schema = T.StructType([T.StructField("objectid", T.LongType()), T.StructField("crop_list", T.StringType())])
    rows = [(i, f'a, "b" {i}') for i in range(4000)]
    lines = ["\ufeffOBJECTID,crop_list", *[f'{i},"a, ""b"" {i}"' for i, _ in rows]]
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    plain.write_bytes("\r\n".join(lines).encode())
    broken.write_text("\n".join([*lines, '4000,"two\nlines"']))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split, whole = (read_delivery(spark, str(p), schema) for p in (plain, broken))
        assert split.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, split.collect())) == rows
        assert whole.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, whole.collect())) == [*rows, (4000, "two\nlines")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_write_hands_long_texts_to_python_in_small_batches(spark, tmp_path):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows]), "bytes": pa.array([batch.nbytes])})

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 800).alias("text"))
    got = write_and_read(texts.mapInArrow(measure, "rows long, bytes long"), str(tmp_path / "sizes")).collect()
    assert sum(r.rows for r in got) == 9000
    assert max(r.bytes for r in got) < 8 << 20
