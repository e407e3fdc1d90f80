"""Declared schemas of the raw inventory tables and their readers.

Every raw table is read with the schema below instead of trusting what the
files say, so a delivery with a drifted type fails at the scan instead of
deep inside a join.  Each table is one Parquet file or folder named after the
table below a root folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from terracarbon.config import NULL_TOKENS
from terracarbon.sources.files import read_delivery

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "evc_pixels": _schema(("objectid", _L), ("value", _I), ("classnames", _S)),
    "evh_pixels": _schema(("objectid", _L), ("value", _I), ("classnames", _S)),
    "evt_pixels": _schema(("objectid", _L), ("pointid", _L), ("evt_name", _S), ("reclass_16", _S)),
    "farm_survey": _schema(
        ("objectid", _L),
        ("survey_year", _I),
        ("ag_class", _S),
        ("nitrogren_", _S),
        ("organic", _S),
        ("crop_list", _S),
        ("loaded_at", _TS),
    ),
    "soil_points": _schema(("pointid", _L), ("mukey", _S), ("soc0_30", _D)),
    "pixel_coords": _schema(
        ("pointid", _L), ("lon", _D), ("lat", _D), ("grid_code", _I), ("orig_fid", _L)
    ),
    "boundary_vertices": _schema(("shape_id", _L), ("seq", _I), ("x", _D), ("y", _D)),
    "veg_groups": _schema(("layer", _S), ("class_name", _S), ("group_code", _S)),
    "evt_reclass": _schema(("evt", _S), ("reclass_category", _S), ("n_category", _S)),
    "carbon_density": _schema(("lf_key", _S), ("w_total_mt_cha", _D)),
    "nitrogen_rates": _schema(("nitrogen", _S), ("n_rate_lbs_acre", _D)),
    "practices": _schema(
        ("land_type", _S),
        ("crop", _S),
        ("practice", _S),
        ("acres_2016", _D),
        ("acres_2030", _D),
        ("carbon", _D),
        ("n2o", _S),
        ("ch4", _S),
        ("payment", _S),
    ),
    "practice_crop_map": _schema(("crop", _S), ("land_class", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class LandTables:
    """The raw tables of one county inventory, read lazily."""

    evc: DataFrame
    evh: DataFrame
    evt: DataFrame
    survey: DataFrame
    soil: DataFrame
    coords: DataFrame
    boundary: DataFrame
    veg_groups: DataFrame
    evt_reclass: DataFrame
    density: DataFrame
    rates: DataFrame
    practices: DataFrame


# What means "no value" in CSV deliveries, table by table; any other table uses "" and NA.
DELIVERY_NULLS: dict[str, tuple[str, ...]] = {
    "farm_survey": NULL_TOKENS,
    "veg_groups": ("NA",),
    "evt_reclass": ("NA",),
    "carbon_density": ("NA",),
    "nitrogen_rates": ("NA",),
}


def load_tables(spark: SparkSession, root: str) -> LandTables:
    """All raw tables below ``root``; nothing is scanned until an action runs."""
    return _tables(lambda name: read_table(spark, root, name))


def load_deliveries(spark: SparkSession, paths: Mapping[str, str | Sequence[str]]) -> LandTables:
    """Raw tables straight from CSV files: table name to the files or folders of its deliveries.

    A table without deliveries is empty.
    """

    def read(name: str) -> DataFrame:
        if name not in paths:
            return spark.createDataFrame([], SCHEMAS[name])
        return read_delivery(spark, paths[name], SCHEMAS[name], DELIVERY_NULLS.get(name, ("", "NA")))

    return _tables(read)


def _tables(r: Callable[[str], DataFrame]) -> LandTables:
    return LandTables(
        evc=r("evc_pixels"),
        evh=r("evh_pixels"),
        evt=r("evt_pixels"),
        survey=r("farm_survey"),
        soil=r("soil_points"),
        coords=r("pixel_coords"),
        boundary=r("boundary_vertices"),
        veg_groups=r("veg_groups"),
        evt_reclass=r("evt_reclass"),
        density=r("carbon_density"),
        rates=r("nitrogen_rates"),
        practices=r("practices"),
    )
