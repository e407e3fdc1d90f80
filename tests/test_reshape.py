"""Reshaping helpers on small hand-made rows, including nulls and unlisted labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from terracarbon.operators import reshape as R


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_positions_and_relocation(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x INT, y STRING, z DOUBLE")
    assert R.select_by_position(df, [3, 1]).columns == ["z", "x"]
    assert R.drop_by_position(df, [2]).columns == ["x", "z"]
    assert R.relocate(df, ["z"]).columns == ["z", "x", "y"]


def test_numeric_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.00125, "k", 2)], "v DOUBLE, s STRING, n INT")
    out = R.round_values(df, 4).first()
    assert out.v == 0.0012 and out.s == "k" and out.n == 2


def test_membership_is_never_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "c STRING")
    assert _rows(df.select(R.in_list("c", ["a"]), R.not_in_list("c", ["a"]))) == [
        (True, False),
        (False, True),
        (False, True),
    ]


def test_recode_keeps_other_labels(spark):
    df = spark.createDataFrame([("Wetland",), (None,), ("Shrubland",)], "c STRING")
    got = [r[0] for r in df.select(R.recode("c", {"Wetland": "Riparian/Wetland"})).collect()]
    assert got == ["Riparian/Wetland", None, "Shrubland"]


def test_order_by_levels_and_total_last(spark):
    df = spark.createDataFrame([("Total",), ("b",), ("z",), ("a",), (None,)], "k STRING")
    assert [r.k for r in R.order_by_levels(df, "k", ["b", "a"]).collect()][:2] == ["b", "a"]
    assert [r.k for r in R.order_total_last(df, "k").collect()] == [None, "a", "b", "z", "Total"]


def test_keep_first_and_shares(spark):
    df = spark.createDataFrame(
        [(2016, "a", 1.0), (2016, "b", 3.0), (2016, "Total", 4.0), (2019, "a", 0.0), (2019, None, 0.0)],
        "y INT, land_class STRING, v DOUBLE",
    )
    first = R.keep_first(df, ["y"], [F.col("v").desc(), F.col("land_class").asc_nulls_last()])
    assert sorted(_rows(first.select("y", "land_class"))) == [(2016, "Total"), (2019, "a")]
    shares = {(r.y, r.land_class): r.share for r in R.share_of_total(df, "v", ["y"]).collect()}
    assert shares[(2016, "a")] == 0.25 and shares[(2016, "b")] == 0.75
    assert shares[(2019, "a")] is None and (2016, "Total") not in shares


def test_pivot_long_split_keeps_whole_class(spark):
    df = spark.createDataFrame([(2016, 1.0, None)], "year INT, acres_row_crop DOUBLE, soilc_fallow DOUBLE")
    got = sorted(_rows(R.pivot_long_split(df, ["year"], ["acres_row_crop", "soilc_fallow"])), key=str)
    assert got == sorted([(2016, "acres", "row_crop", 1.0), (2016, "soilc", "fallow", None)], key=str)


def test_labels(spark):
    df = spark.createDataFrame([(1234567.891, 0.1234), (None, None)], "v DOUBLE, s DOUBLE")
    assert _rows(df.select(R.format_thousands("v"), R.percent_label("s"))) == [("1,234,567.89", "12.34%"), (None, None)]
