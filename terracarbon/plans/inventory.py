"""Pixel ledger and land-class inventory.

The pipeline is a chain of DataFrame transforms:

    vegetation_stack   cover, height and type layers joined per pixel, with
                       their groups, stratum key, land class and nitrogen category
    normalize_survey   current, rule-normalized farm class per pixel and year
    overlay_landcover  survey over stack: final class, stratum, nitrogen, source
    pixel_ledger       per-pixel aboveground and soil carbon and fertilizer N2O
    class_inventory    sums per land class with a Total row

Survey years are a column, never a loop: one plan computes every year, and a
filter on ``survey_year`` is pushed down to the survey scan when only one
year is wanted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import (
    CLASS_ALIASES,
    DEFAULT_FACTORS,
    FARM_CLASSES,
    NULL_TOKENS,
    TOTAL,
    Factors,
)
from terracarbon.functions.columns import acres_of, concat_na, null_tokens_to_null, sum_or_zero
from terracarbon.operators.lookup import sized_broadcast, unique_lookup
from terracarbon.operators.summaries import with_total_row


@dataclass(frozen=True)
class SurveyRules:
    """Normalization rules of the farm survey, applied in this order."""

    # (1) classes whose nitrogen category becomes the text "0"
    zero_nitrogen_classes: tuple = ("Barren / Fallow", "Greenhouse")
    # (2), (3) class recodes, applied one after another
    recodes: tuple = (("Irrigated Pasture", "Fodder"), ("Barren / Fallow", "Fallow"))
    # (4) class -> nitrogen category, limited to some survey years
    nitrogen_by_class: tuple = (("Pastureland", "Field Crops", (2012, 2016)),)
    null_tokens: tuple = NULL_TOKENS


DEFAULT_RULES = SurveyRules()
LEGACY_RULES = SurveyRules(recodes=(("Irrigated Pasture", "Fodder"),), nitrogen_by_class=())


@dataclass(frozen=True)
class OverlayOptions:
    """How the survey overlays the vegetation stack."""

    aliases: tuple = tuple(CLASS_ALIASES.items())
    # Stack column that gives the class of pixels without a survey class.
    stack_class_column: str = "stack_class"
    # Whether pixels without a survey class take the stack's nitrogen category.
    stack_nitrogen: bool = True


LEGACY_OVERLAY = OverlayOptions(aliases=(), stack_class_column="reclass_16", stack_nitrogen=False)


def _recode(c: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    for old, new in pairs:
        c = F.when(c == old, F.lit(new)).otherwise(c)
    return c


# ---------------------------------------------------------------------------
# Vegetation stack


def vegetation_stack(
    evc: DataFrame, evh: DataFrame, evt: DataFrame, veg_groups: DataFrame, evt_reclass: DataFrame
) -> DataFrame:
    """Cover, height and type layers joined on ``objectid`` with their lookups.

    Only objects present in all three layers are kept.  Each label's group
    comes from ``veg_groups`` by exact text; the stratum key is type, height
    and cover group concatenated, a missing group written ``NA``.
    """
    cover = evc.select("objectid", F.col("classnames").alias("cover_label"))
    height = evh.select("objectid", F.col("classnames").alias("height_label"))
    types = evt.select("objectid", "pointid", "evt_name", "reclass_16")
    stack = types.join(height, "objectid").join(cover, "objectid")

    groups = unique_lookup(veg_groups.select("layer", "class_name", "group_code"), ["layer", "class_name"])
    for layer, label, out in (
        ("type", "evt_name", "type_group"),
        ("height", "height_label", "height_group"),
        ("cover", "cover_label", "cover_group"),
    ):
        lut = groups.where(F.col("layer") == layer).select(
            F.col("class_name").alias(f"_{out}_label"), F.col("group_code").alias(out)
        )
        stack = stack.join(sized_broadcast(lut), F.col(label) == F.col(f"_{out}_label"), "left").drop(
            f"_{out}_label"
        )

    reclass = unique_lookup(evt_reclass.select("evt", "reclass_category", "n_category"), ["evt"]).select(
        F.col("evt").alias("_evt"),
        F.col("reclass_category").alias("stack_class"),
        F.col("n_category").alias("stack_nitrogen"),
    )
    stack = stack.join(sized_broadcast(reclass), F.col("evt_name") == F.col("_evt"), "left").drop("_evt")
    return stack.select(
        "objectid",
        "pointid",
        "cover_label",
        "height_label",
        "evt_name",
        "cover_group",
        "height_group",
        "type_group",
        concat_na("type_group", "height_group", "cover_group").alias("stratum_key"),
        "stack_class",
        "stack_nitrogen",
        "reclass_16",
    )


VEGETATION_STACK_COLUMNS = [
    "objectid",
    "pointid",
    "cover_label",
    "height_label",
    "evt_name",
    "cover_group",
    "height_group",
    "type_group",
    "stratum_key",
    "stack_class",
    "stack_nitrogen",
]


def count_pointid_rows(stack: DataFrame) -> DataFrame:
    """Stack rows that have a pointid, each with ``pointid_rows``: how many stack rows carry that pointid.

    Rows without a pointid cannot be overlaid and are left out.  The count
    runs as a window partitioned by pointid, which is the partitioning the
    survey join needs next, so it adds no shuffle of its own.
    """
    return stack.where(F.col("pointid").isNotNull()).withColumn(
        "pointid_rows", F.count(F.lit(1)).over(Window.partitionBy("pointid"))
    )


def split_counted(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) rows of a counted stack: a pointid on more than one row is ambiguous."""
    usable = counted.where(F.col("pointid_rows") == 1).drop("pointid_rows")
    quarantined = counted.where(F.col("pointid_rows") > 1).drop("pointid_rows")
    return usable, quarantined


def split_repeated_pointids(stack: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) stack rows; all rows of a pointid carried more than once are quarantined."""
    return split_counted(count_pointid_rows(stack))


# ---------------------------------------------------------------------------
# Farm survey


def current_survey_rows(survey: DataFrame) -> DataFrame:
    """Latest delivery per (objectid, survey_year), raw values unchanged.

    Rows delivered at the same instant for the same pixel-year are copies,
    so picking the maximum by ``loaded_at`` is deterministic; exact repeats
    count once.  Pixel-years are almost as many as deliveries, so map-side
    pre-aggregation would save nothing; instead the deliveries are shuffled
    once by pixel id, the aggregate runs on that partitioning, and the join
    with the vegetation stack on the same id reuses it without a second
    shuffle of the survey.
    """
    values = [c for c in survey.columns if c not in ("objectid", "survey_year")]
    return (
        survey.repartition("objectid")
        .groupBy("objectid", "survey_year")
        .agg(F.max_by(F.struct(*values), "loaded_at").alias("_row"))
        .select("objectid", "survey_year", *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def apply_survey_rules(current: DataFrame, rules: SurveyRules = DEFAULT_RULES) -> DataFrame:
    """Null tokens, nitrogen rules and class recodes on current survey rows.

    Adds ``nitrogen_cat`` and ``source`` ('calag' for a surveyed class,
    'landfire' otherwise) and replaces ``ag_class`` by its recoded value.
    """
    raw_class = null_tokens_to_null("ag_class", rules.null_tokens)
    nitrogen = null_tokens_to_null("nitrogren_", rules.null_tokens)
    nitrogen = F.when(raw_class.isin(*rules.zero_nitrogen_classes), F.lit("0")).otherwise(nitrogen)
    cls = _recode(raw_class, rules.recodes)
    for klass, category, years in rules.nitrogen_by_class:
        nitrogen = F.when((cls == klass) & F.col("survey_year").isin(*years), F.lit(category)).otherwise(
            nitrogen
        )
    nitrogen = F.when(cls.isNotNull(), nitrogen)
    source = F.when(raw_class.isNull(), F.lit("landfire")).otherwise(F.lit("calag"))
    return current.select(
        F.col("objectid").alias("pointid"),
        "survey_year",
        cls.alias("ag_class"),
        nitrogen.alias("nitrogen_cat"),
        source.alias("source"),
        "loaded_at",
    )


def normalize_survey(
    survey: DataFrame, years: Sequence[int] | None = None, rules: SurveyRules = DEFAULT_RULES
) -> DataFrame:
    """One current, rule-normalized row per (pointid, survey_year)."""
    if years is not None:
        survey = survey.where(F.col("survey_year").isin(*years))
    cols = ["objectid", "survey_year", "ag_class", "nitrogren_", "loaded_at"]
    return apply_survey_rules(current_survey_rows(survey.select(*cols)), rules)


# ---------------------------------------------------------------------------
# Overlay and ledger


def overlay_landcover(
    usable_stack: DataFrame,
    survey_rows: DataFrame,
    options: OverlayOptions = OverlayOptions(),
    keys: Sequence[str] = ("survey_year",),
) -> DataFrame:
    """Final class, stratum key, nitrogen category and source per pixel and year.

    An inner join on pointid: pixels missing from the stack or the survey
    year drop out.  A surveyed class wins outright, including its nitrogen
    category even when that is null; otherwise the stack supplies all three.
    ``keys`` are the survey columns that tell a pixel's rows apart.
    """
    stack = usable_stack.select(
        "pointid",
        F.col(options.stack_class_column).alias("_stack_class"),
        F.col("stratum_key").alias("_stack_key"),
        (F.col("stack_nitrogen") if options.stack_nitrogen else F.lit(None).cast("string")).alias("_stack_n"),
    )
    survey = survey_rows.select("pointid", *keys, "ag_class", "nitrogen_cat", "source")
    joined = stack.join(survey, "pointid")
    surveyed = F.col("ag_class").isNotNull()
    land_class = F.when(surveyed, F.col("ag_class")).otherwise(F.col("_stack_class"))
    return joined.select(
        *keys,
        "pointid",
        _recode(land_class, options.aliases).alias("land_class"),
        F.when(surveyed, F.col("ag_class")).otherwise(F.col("_stack_key")).alias("stratum_key"),
        F.when(surveyed, F.col("nitrogen_cat")).otherwise(F.col("_stack_n")).alias("nitrogen_cat"),
        "source",
    )


def n2o_per_pixel(rate: Column, factors: Factors = DEFAULT_FACTORS) -> Column:
    """Fertilizer N2O, t CO2e per pixel, of a rate in lb N per acre."""
    return (
        rate
        * F.lit(factors.n_acres_per_pixel)
        * F.lit(factors.n2o_loss_share)
        * F.lit(factors.n2o_gwp)
        * F.lit(factors.tonnes_per_lb)
    )


def aboveground_per_pixel(density: Column, factors: Factors = DEFAULT_FACTORS) -> Column:
    """Aboveground carbon per pixel of a density in t C per hectare."""
    c = density * F.lit(factors.pixel_ha)
    return c if factors.stock_multiplier == 1.0 else c * F.lit(factors.stock_multiplier)


def carbon_factors(
    pixels: DataFrame, density: DataFrame, rates: DataFrame, factors: Factors = DEFAULT_FACTORS
) -> DataFrame:
    """Attach aboveground carbon (by stratum key) and fertilizer N2O (by nitrogen category)."""
    dens = unique_lookup(density.select("lf_key", "w_total_mt_cha"), ["lf_key"])
    rate = unique_lookup(rates.select("nitrogen", "n_rate_lbs_acre"), ["nitrogen"])
    out = pixels.join(sized_broadcast(dens), F.col("stratum_key") == F.col("lf_key"), "left")
    out = out.join(sized_broadcast(rate), F.col("nitrogen_cat") == F.col("nitrogen"), "left")
    return out.withColumns(
        {
            "aboveground_t_c": aboveground_per_pixel(F.col("w_total_mt_cha"), factors),
            "n2o_t_co2e": F.coalesce(n2o_per_pixel(F.col("n_rate_lbs_acre"), factors), F.lit(0.0)),
        }
    ).drop("lf_key", "w_total_mt_cha", "nitrogen", "n_rate_lbs_acre")


def pixel_ledger(
    overlay: DataFrame,
    soil: DataFrame,
    density: DataFrame,
    rates: DataFrame,
    factors: Factors = DEFAULT_FACTORS,
    keys: Sequence[str] = ("survey_year",),
) -> DataFrame:
    """Per-pixel stocks and emissions; pixels without a soil row drop out.

    The soil join shares the overlay's pointid partitioning; the two lookups
    are broadcast, so the ledger costs no shuffle beyond the soil side.
    """
    soil_t_c = F.col("soc0_30") * F.lit(factors.pixel_m2) / F.lit(factors.soil_g_per_tonne)
    if factors.stock_multiplier != 1.0:
        soil_t_c = soil_t_c * F.lit(factors.stock_multiplier)
    with_soil = overlay.join(soil.select("pointid", "soc0_30"), "pointid").withColumn("soil_t_c", soil_t_c)
    return carbon_factors(with_soil, density, rates, factors).select(
        *keys,
        "pointid",
        "land_class",
        "aboveground_t_c",
        "soil_t_c",
        "n2o_t_co2e",
        "source",
        "stratum_key",
        "nitrogen_cat",
    )


LEDGER_COLUMNS = ["pointid", "land_class", "aboveground_t_c", "soil_t_c", "n2o_t_co2e", "source"]


# ---------------------------------------------------------------------------
# Summaries


def class_sums(ledger: DataFrame, keys: Sequence[str], measures: Sequence[str], factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Pixels, acres and null-skipping sums (0 when all null) per key."""
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pixels"), *[sum_or_zero(m).alias(m) for m in measures]
    ).withColumn("acres", acres_of("pixels", factors.pixel_m2, factors.acre_m2))


def add_urban_trees(summary: DataFrame, factors: Factors = DEFAULT_FACTORS, klass: str = "Developed") -> DataFrame:
    """Urban tree carbon on the Developed class: acres x t CO2e/acre / 3.67 (t C)."""
    addition = F.col("acres") * F.lit(factors.urban_tree_t_co2e_per_acre) / F.lit(factors.co2_per_c)
    return summary.withColumn(
        "aboveground_t_c",
        F.when(F.col("land_class") == klass, F.col("aboveground_t_c") + addition).otherwise(
            F.col("aboveground_t_c")
        ),
    )


INVENTORY_MEASURES = ["aboveground_t_c", "soil_t_c", "n2o_t_co2e"]


def class_inventory(
    ledger: DataFrame, by: Sequence[str] = (), factors: Factors = DEFAULT_FACTORS, urban_trees: bool = True
) -> DataFrame:
    """Land-class inventory with a Total row per ``by`` group.

    Sums are taken before stocks are added, so a pixel with one null stock
    keeps the other.  Urban trees are added to Developed before the Total,
    which sums the class rows.
    """
    classes = class_sums(ledger, [*by, "land_class"], INVENTORY_MEASURES, factors)
    return inventory_of_classes(classes, by, factors, urban_trees)


def inventory_of_classes(
    classes: DataFrame, by: Sequence[str] = (), factors: Factors = DEFAULT_FACTORS, urban_trees: bool = True
) -> DataFrame:
    """Urban trees, Total rows and total stocks over the summed rows of ``class_sums``."""
    if urban_trees:
        classes = add_urban_trees(classes, factors)
    out = with_total_row(classes, "land_class", by, count_cols=["pixels"], sum_cols=INVENTORY_MEASURES)
    return out.select(
        *by,
        "land_class",
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        *INVENTORY_MEASURES,
        (F.col("aboveground_t_c") + F.col("soil_t_c")).alias("total_stock_t_c"),
    )


def class_acreage(ledger: DataFrame, by: Sequence[str] = (), factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Pixels and acres per land class, with a Total row."""
    keys = [*by, "land_class"]
    classes = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("pixels"))
    out = with_total_row(classes, "land_class", by, count_cols=["pixels"], sum_cols=[])
    return out.select(*by, "land_class", "pixels", acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"))


def working_lands_inventory(
    ledger: DataFrame, farm_classes: Sequence[str] = FARM_CLASSES, factors: Factors = DEFAULT_FACTORS
) -> DataFrame:
    """Surveyed farm pixels of the farm classes per survey year, with a yearly Total."""
    farm = ledger.where((F.col("source") == "calag") & F.col("land_class").isin(*farm_classes))
    classes = class_sums(farm, ["survey_year", "land_class"], INVENTORY_MEASURES, factors)
    out = with_total_row(classes, "land_class", ["survey_year"], count_cols=["pixels"], sum_cols=INVENTORY_MEASURES)
    return out.select(
        "survey_year",
        "land_class",
        "pixels",
        (F.col("pixels") * F.lit(int(factors.pixel_m2))).cast("bigint").alias("sq_meters"),
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        *INVENTORY_MEASURES,
        (F.col("aboveground_t_c") + F.col("soil_t_c")).alias("total_stock_t_c"),
    )


