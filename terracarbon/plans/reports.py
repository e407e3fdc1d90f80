"""Report tables built on the pixel ledger, the inventories and the practice table.

Breakdowns aggregate the ledger once per grouping (partial aggregation
absorbs skewed classes); comparisons between years join pixel-level
overlays on (pointid, year) or small per-class summaries by class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import ALL_CLASSES, DEFAULT_FACTORS, LEGACY_FARM_CLASSES, RAW_SURVEY_CLASSES, Factors
from terracarbon.functions.columns import acres_of, exact_mean, exact_sum, number_or_null, number_or_zero, sum_or_zero
from terracarbon.operators.lookup import sized_broadcast
from terracarbon.operators.reshape import format_thousands, percent_label
from terracarbon.operators.summaries import with_total_row

# ---------------------------------------------------------------------------
# Conservation practices

ADOPTION_PCTS = (25, 50, 75, 100)
ACREAGE_YEARS = (2016, 2030)


def practice_rate(carbon: str = "carbon", n2o: str = "n2o", ch4: str = "ch4") -> Column:
    """t CO2e per acre per year of one practice; a missing or unreadable gas counts as 0."""
    return number_or_zero(carbon) + number_or_zero(n2o) + number_or_zero(ch4)


def practice_potential(practices: DataFrame) -> DataFrame:
    """Full-adoption potential per crop for 2016 and 2030 acres (alternatives summed as given)."""
    rated = practices.withColumn("_rate", practice_rate())
    return rated.groupBy("crop").agg(
        F.count(F.lit(1)).alias("practices"),
        exact_sum(F.col("acres_2016") * F.col("_rate")).alias("potential_2016"),
        exact_sum(F.col("acres_2030") * F.col("_rate")).alias("potential_2030"),
    )


def practice_by_land_class(potential: DataFrame, crop_map: DataFrame, inventory: DataFrame) -> DataFrame:
    """Practice potentials per land class beside that class's acres and stock.

    Crop labels are matched exactly; crops without a class share one row whose
    class, acres and stock are null.
    """
    mapped = potential.join(sized_broadcast(crop_map.select("crop", "land_class")), "crop", "left")
    by_class = mapped.groupBy("land_class").agg(
        F.count(F.lit(1)).alias("crops"),
        F.sum("practices").alias("practices"),
        exact_sum(F.col("potential_2016")).alias("potential_2016"),
        exact_sum(F.col("potential_2030")).alias("potential_2030"),
    )
    classes = inventory.select(
        "land_class", F.col("acres").alias("class_acres"), F.col("total_stock_t_c").alias("class_stock_t_c")
    )
    return by_class.join(classes, "land_class", "left")


def adoption_scenarios(
    practices: DataFrame, pcts: Sequence[int] = ADOPTION_PCTS, years: Sequence[int] = ACREAGE_YEARS
) -> DataFrame:
    """CO2e of each practice at each adoption rate on each year's crop acres."""
    acreage = F.array(
        *[F.struct(F.lit(int(y)).alias("acreage_year"), F.col(f"acres_{y}").alias("acres")) for y in years]
    )
    rated = practices.select("crop", "practice", practice_rate().alias("_rate"), F.explode(acreage).alias("_a"))
    scenarios = rated.select(
        "crop",
        "practice",
        "_rate",
        F.col("_a.acreage_year").alias("acreage_year"),
        F.col("_a.acres").alias("acres"),
        F.explode(F.array(*[F.lit(int(p)) for p in pcts])).alias("adoption_pct"),
    )
    return scenarios.select(
        "crop",
        "practice",
        F.col("adoption_pct").cast("int").alias("adoption_pct"),
        F.col("acreage_year").cast("int").alias("acreage_year"),
        "acres",
        (F.col("acres") * F.col("_rate") * F.col("adoption_pct") / F.lit(100)).alias("co2e"),
    )


def mitigation_scenarios(
    forecast: DataFrame, practices: DataFrame, crop_map: DataFrame, pcts: Sequence[int] = ADOPTION_PCTS
) -> DataFrame:
    """Forecast N2O of every land class beside what its best practice would save, per adoption rate.

    ``forecast`` holds (land_class, acres, baseline_n2o).  Practices of a class
    compete for the same acres, so only the one with the highest positive rate
    is adopted, the first by name among equals.  A class without one, or with
    negative forecast acres, saves nothing.  A row per rate sums up all classes.
    """
    rated = practices.join(crop_map.select("crop", "land_class"), "crop").select("land_class", "practice", practice_rate().alias("_rate"))
    best = rated.where("_rate > 0").groupBy("land_class").agg(F.min(F.struct((-F.col("_rate")).alias("_cost"), "practice")).alias("_best"))
    rate = -F.col("_best._cost")
    scenarios = forecast.join(best, "land_class", "left").select(
        "land_class",
        F.explode(F.array(*[F.lit(int(p)) for p in pcts])).alias("adoption_pct"),
        "acres",
        "baseline_n2o",
        F.col("_best.practice").alias("practice"),
        rate.alias("_rate"),
    )
    saving = F.when(F.col("_rate").isNull() | (F.col("acres") < 0), F.lit(0.0)).otherwise(
        F.col("acres") * F.col("_rate") * F.col("adoption_pct") / F.lit(100)
    )
    scenarios = scenarios.withColumn("saving_co2e", saving).withColumn("with_practices", F.col("baseline_n2o") - F.col("saving_co2e"))
    columns = ["land_class", "adoption_pct", "acres", "baseline_n2o", "practice", "saving_co2e", "with_practices"]
    sums = [exact_sum(c).alias(c) for c in ("acres", "baseline_n2o", "saving_co2e", "with_practices")]
    totals = scenarios.groupBy("adoption_pct").agg(*sums)
    totals = totals.withColumns({"land_class": F.lit(ALL_CLASSES), "practice": F.lit(None).cast("string")})
    return scenarios.select(*columns).unionByName(totals.select(*columns))


def practice_code(practice: str | Column = "practice") -> Column:
    """First parenthesised text of a practice name, brackets included; null when there is none."""
    c = F.col(practice) if isinstance(practice, str) else practice
    return F.regexp_substr(c, F.lit(r"\([^)]*\)"))


def practice_coefficients(practices: DataFrame, excluded_crops: Sequence[str] = ("Orchard",)) -> DataFrame:
    """Long carbon and N2O coefficients, one row per (crop, gas, practice code)."""
    kept = practices.where(~F.coalesce(F.col("crop").isin(*excluded_crops), F.lit(False)))
    coded = kept.select(
        "crop",
        "practice",
        practice_code().alias("practice_code"),
        number_or_null("carbon").alias("carbon"),
        number_or_null("n2o").alias("n2o"),
    )
    long = coded.unpivot(["crop", "practice", "practice_code"], ["carbon", "n2o"], "gas", "coefficient")
    first = long.groupBy("crop", "gas", "practice_code").agg(
        F.min_by(F.struct("practice", "coefficient"), "practice").alias("_first")
    )
    return first.select(
        "crop", "gas", "practice_code", F.col("_first.practice").alias("practice"), F.col("_first.coefficient").alias("coefficient")
    )


# ---------------------------------------------------------------------------
# Lookup and label audits


def lookup_gaps(evt: DataFrame, veg_groups: DataFrame) -> DataFrame:
    """Type labels of the type layer with no group in the type lookup, with their pixel counts."""
    known = veg_groups.where(F.col("layer") == "type").select(F.col("class_name").alias("evt_name")).distinct()
    labels = evt.where(F.col("evt_name").isNotNull()).groupBy("evt_name").agg(F.count(F.lit(1)).alias("pixels"))
    return labels.join(sized_broadcast(known), "evt_name", "left_anti")


def distinct_label_counts(layers: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, distinct labels (null counted as one value) and null presence per layer."""
    parts = []
    for name, df, column in layers:
        label = F.col(column)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(label).alias("_distinct"),
                (F.count(F.lit(1)) > F.count(label)).alias("has_null"),
            ).select(
                F.lit(name).alias("layer"),
                "row_count",
                (F.col("_distinct") + F.when(F.col("has_null"), 1).otherwise(0)).alias("labels"),
                "has_null",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Ledger breakdowns

MEASURES = ["aboveground_t_c", "soil_t_c", "n2o_t_co2e"]


def county_totals(ledger: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """One row per survey year summing the whole ledger; no urban-tree addition."""
    sums = ledger.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("pixels"), *[sum_or_zero(m).alias(m) for m in MEASURES]
    )
    return sums.select(
        "survey_year",
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        *MEASURES,
        (F.col("aboveground_t_c") + F.col("soil_t_c")).alias("total_stock_t_c"),
    )


def source_split(ledger: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Pixels, acres and sums per (land_class, source)."""
    sums = ledger.groupBy("land_class", "source").agg(
        F.count(F.lit(1)).alias("pixels"), *[sum_or_zero(m).alias(m) for m in MEASURES]
    )
    return sums.select(
        "land_class", "source", "pixels", acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"), *MEASURES
    )


def emissions_by_nitrogen(ledger: DataFrame, rates: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Pixels, acres and N2O per (survey_year, nitrogen category), with whether a rate exists."""
    sums = ledger.groupBy("survey_year", "nitrogen_cat").agg(
        F.count(F.lit(1)).alias("pixels"), sum_or_zero("n2o_t_co2e").alias("n2o_t_co2e")
    )
    known = rates.select(F.col("nitrogen").alias("_rate_cat")).distinct()
    joined = sums.join(sized_broadcast(known), F.col("nitrogen_cat") == F.col("_rate_cat"), "left")
    return joined.select(
        "survey_year",
        "nitrogen_cat",
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        "n2o_t_co2e",
        F.col("_rate_cat").isNotNull().alias("has_rate"),
    )


def missing_density_strata(ledger: DataFrame, density: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Stratum keys whose pixels got no aboveground carbon, and why."""
    missing = ledger.where(F.col("aboveground_t_c").isNull()).groupBy("stratum_key").agg(
        F.count(F.lit(1)).alias("pixels"), F.count_distinct("land_class").alias("classes")
    )
    keys = density.select(F.col("lf_key").alias("_lf_key")).distinct()
    joined = missing.join(sized_broadcast(keys), F.col("stratum_key") == F.col("_lf_key"), "left")
    return joined.select(
        "stratum_key",
        F.when(F.col("_lf_key").isNull(), F.lit("no row")).otherwise(F.lit("null density")).alias("reason"),
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        "classes",
    )


def stock_histogram(ledger: DataFrame, width: float = 0.1) -> DataFrame:
    """Pixel counts per (land_class, stock bin); nulls in either stock read as 0."""
    stock = F.coalesce(F.col("aboveground_t_c"), F.lit(0.0)) + F.coalesce(F.col("soil_t_c"), F.lit(0.0))
    w = F.lit(float(width))
    binned = ledger.select("land_class", (F.floor(stock / w) * w).alias("bin_lower"))
    return binned.groupBy("land_class", "bin_lower").agg(F.count(F.lit(1)).alias("pixels"))


def class_order_by_intensity(ledger: DataFrame) -> DataFrame:
    """Classes ranked by mean stock per pixel (nulls last, then class name)."""
    both = F.when(
        F.col("aboveground_t_c").isNotNull() & F.col("soil_t_c").isNotNull(),
        F.col("aboveground_t_c") + F.col("soil_t_c"),
    )
    per_class = ledger.where(F.col("land_class").isNotNull()).groupBy("land_class").agg(
        F.count(F.lit(1)).alias("pixels"), exact_mean(both).alias("mean_stock")
    )
    order = Window.orderBy(F.col("mean_stock").asc_nulls_last(), F.col("land_class").asc())
    return per_class.select("land_class", "pixels", "mean_stock", F.row_number().over(order).cast("int").alias("rank_order"))


# ---------------------------------------------------------------------------
# Formatted report


def formatted_inventory(inventory: DataFrame, total_label: str = "Total") -> DataFrame:
    """Report text of an inventory: separators, two decimals, and acre shares of the Total row."""
    # The inventory has one row per class; the window over it is a handful of rows.
    total = F.max(F.when(F.col("land_class") == total_label, F.col("acres"))).over(Window.partitionBy())
    joined = inventory.withColumn("_total_acres", total)
    share = F.bround(F.try_divide(F.col("acres"), F.col("_total_acres")), 4)
    return joined.select(
        "land_class",
        format_thousands("acres").alias("acres_text"),
        format_thousands("total_stock_t_c").alias("stock_text"),
        format_thousands("n2o_t_co2e").alias("n2o_text"),
        share.alias("acre_share"),
        percent_label(share).alias("share_text"),
    )


# ---------------------------------------------------------------------------
# Year-to-year comparisons

YEAR_PAIRS = ((2012, 2016), (2016, 2019))


def _pairs(pairs: Sequence[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(a).alias("from_year"), F.lit(b).alias("to_year")) for a, b in pairs])


def land_class_transitions(
    overlay: DataFrame, pairs: Sequence[tuple[int, int]] = YEAR_PAIRS, factors: Factors = DEFAULT_FACTORS
) -> DataFrame:
    """Pixel counts per (from_year, to_year, from_class, to_class) for pixels present in both years.

    Each from-year row is tagged with its to-year, so all pairs need one
    equi-join of the overlay with itself on (pointid, year).
    """
    base = overlay.select("pointid", "survey_year", "land_class")
    tagged = base.select(
        "pointid", F.col("land_class").alias("from_class"), "survey_year", F.explode(_pairs(pairs)).alias("_p")
    ).where(F.col("_p.from_year") == F.col("survey_year"))
    source = tagged.select(
        "pointid", "from_class", F.col("_p.from_year").alias("from_year"), F.col("_p.to_year").alias("to_year")
    )
    target = base.select("pointid", F.col("survey_year").alias("to_year"), F.col("land_class").alias("to_class"))
    moved = source.join(target, ["pointid", "to_year"])
    counts = moved.groupBy("from_year", "to_year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("pixels"))
    return counts.select(
        F.col("from_year").cast("int").alias("from_year"),
        F.col("to_year").cast("int").alias("to_year"),
        "from_class",
        "to_class",
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
    )


def stock_change(inventory: DataFrame, pairs: Sequence[tuple[int, int]] = YEAR_PAIRS) -> DataFrame:
    """Acre and stock change per class between paired years; a missing side counts as 0.

    ``inventory`` is the multi-year class inventory (a few rows per year).
    Classes are matched null-safely, so a null class compares with itself.
    """
    keyed = inventory.select("survey_year", "land_class", "acres", "total_stock_t_c")
    tagged = keyed.select("*", F.explode(_pairs(pairs)).alias("_p"))
    before = tagged.where(F.col("_p.from_year") == F.col("survey_year")).select(
        F.col("_p.from_year").alias("from_year"),
        F.col("_p.to_year").alias("to_year"),
        F.col("land_class").alias("_from_class"),
        F.col("acres").alias("_from_acres"),
        F.col("total_stock_t_c").alias("_from_stock"),
    )
    after = tagged.where(F.col("_p.to_year") == F.col("survey_year")).select(
        F.col("_p.from_year").alias("_f"),
        F.col("_p.to_year").alias("_t"),
        F.col("land_class").alias("_to_class"),
        F.col("acres").alias("_to_acres"),
        F.col("total_stock_t_c").alias("_to_stock"),
    )
    cond = (
        (F.col("from_year") == F.col("_f"))
        & (F.col("to_year") == F.col("_t"))
        & F.col("_from_class").eqNullSafe(F.col("_to_class"))
    )
    joined = before.join(after, cond, "full")
    zero = F.lit(0.0)
    from_stock = F.coalesce(F.col("_from_stock"), zero)
    change = F.coalesce(F.col("_to_stock"), zero) - from_stock
    return joined.select(
        F.coalesce(F.col("from_year"), F.col("_f")).cast("int").alias("from_year"),
        F.coalesce(F.col("to_year"), F.col("_t")).cast("int").alias("to_year"),
        F.when(F.col("_f").isNull(), F.col("_from_class")).otherwise(F.col("_to_class")).alias("land_class"),
        (F.coalesce(F.col("_to_acres"), zero) - F.coalesce(F.col("_from_acres"), zero)).alias("acres_change"),
        change.alias("stock_change"),
        F.when(from_stock != 0, change / from_stock).alias("stock_pct_change"),
    )


# ---------------------------------------------------------------------------
# Legacy method


def legacy_inventory(
    ledger: DataFrame,
    farm_classes: Sequence[str] = LEGACY_FARM_CLASSES,
    factors: Factors = DEFAULT_FACTORS,
) -> DataFrame:
    """Per-class pixels, acres and t CO2e sums of a legacy ledger, plus a Total row."""
    classes = ledger.groupBy("land_class").agg(
        F.count(F.lit(1)).alias("pixels"),
        sum_or_zero("aboveground_t_co2e").alias("aboveground_t_co2e"),
        sum_or_zero("n2o_t_co2e").alias("n2o_t_co2e"),
    )
    out = with_total_row(classes, "land_class", (), ["pixels"], ["aboveground_t_co2e", "n2o_t_co2e"])
    return out.select(
        "land_class",
        "pixels",
        acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        "aboveground_t_co2e",
        "n2o_t_co2e",
        F.coalesce(F.col("land_class").isin(*farm_classes), F.lit(False)).alias("farm"),
    )


# ---------------------------------------------------------------------------
# Survey audits


def known_class(c: Column, classes: Sequence[str] = RAW_SURVEY_CLASSES) -> Column:
    """True for a null class or one of the raw survey classes, compared exactly."""
    return c.isNull() | F.coalesce(c.isin(*classes), F.lit(False))


# ---------------------------------------------------------------------------
# Further report tables


def class_storage_intensity(inventory: DataFrame) -> DataFrame:
    """Per-acre stocks and N2O of every land class (and the Total row) per survey year."""
    return inventory.select(
        "survey_year",
        "land_class",
        "acres",
        F.try_divide(F.col("aboveground_t_c"), F.col("acres")).alias("aboveground_per_acre"),
        F.try_divide(F.col("soil_t_c"), F.col("acres")).alias("soil_per_acre"),
        F.try_divide(F.col("total_stock_t_c"), F.col("acres")).alias("stock_per_acre"),
        F.try_divide(F.col("n2o_t_co2e"), F.col("acres")).alias("n2o_per_acre"),
    )


def crop_mix(survey_rows: DataFrame, separator: str = "; ", factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Pixels per (survey_year, farm class, crop) from the crop lists of current, surveyed rows.

    ``survey_rows`` are normalized current rows carrying the raw ``crop_list``.
    Each list is split whole; a crop named twice in one list counts once for
    that pixel, and empty entries are skipped.
    """
    crops = F.array_distinct(F.filter(F.split(F.col("crop_list"), F.lit(separator)), lambda c: c != F.lit("")))
    exploded = survey_rows.where(F.col("ag_class").isNotNull() & F.col("crop_list").isNotNull()).select(
        "survey_year", "ag_class", F.explode(crops).alias("crop")
    )
    counts = exploded.groupBy("survey_year", "ag_class", "crop").agg(F.count(F.lit(1)).alias("pixels"))
    return counts.select(
        "survey_year", "ag_class", "crop", "pixels", acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres")
    )


def soil_stock_by_map_unit(ledger: DataFrame, soil: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Soil carbon per (soil map unit, land class): pixels, acres, total and per-acre soil stock.

    Ledger pixels all have a soil row, so every pixel has its map unit; the
    join is on the pixel id, which both sides are already keyed by.
    """
    units = ledger.join(soil.select("pointid", "mukey"), "pointid")
    sums = units.groupBy("mukey", "land_class").agg(
        F.count(F.lit(1)).alias("pixels"), sum_or_zero("soil_t_c").alias("soil_t_c")
    )
    acres = acres_of("pixels", factors.pixel_m2, factors.acre_m2)
    return sums.select(
        "mukey",
        "land_class",
        "pixels",
        acres.alias("acres"),
        "soil_t_c",
        F.try_divide(F.col("soil_t_c"), acres).alias("soil_per_acre"),
    )
