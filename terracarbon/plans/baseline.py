"""Working-lands panel, observed series, trend lines and baseline projections.

Everything here runs on summaries (a few rows per class and year), so the
pixel-scale work stays in the ledger.  Series are long, keyed by
(survey_year, variable, land_class); the wide forms are exports only.
Years and series are grouping keys: one aggregate fits every series, and
prediction years are exploded from a literal array instead of joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import (
    ALL_CLASSES,
    ALL_CLASSES_DISPLAY,
    SERIES_MEASURES,
    TOTAL,
    WIDE_CLASSES,
    RangelandParams,
)
from terracarbon.functions.columns import class_suffix_col, exact_sum, exact_window_sum, safe_ratio, strict_sum

PANEL_COLUMNS = ["survey_year", "land_class", "acres", "aboveground_t_c", "soil_t_c", "n2o_t_co2e", "total_stock_t_c"]
SERIES_COLUMNS = ["survey_year", "variable", "land_class", "value"]


def rangeland_estimate(inventory: DataFrame, params: RangelandParams = RangelandParams()) -> DataFrame:
    """Rangeland stocks per survey year from blended grassland and shrubland per-acre stocks.

    ``inventory`` is a land-class inventory (land_class, acres, aboveground_t_c,
    soil_t_c).  Weights are matched to classes by name.  When either class is
    missing or has no acres, the stocks are null.
    """
    g = params.grassland_weight
    weight = F.when(F.col("land_class") == "Grassland", F.lit(g)).otherwise(F.lit(params.total_weight - g))
    parts = inventory.where(F.col("land_class").isin("Grassland", "Shrubland")).select(
        "land_class",
        weight.alias("w"),
        safe_ratio("aboveground_t_c", "acres").alias("ab_pa"),
        safe_ratio("soil_t_c", "acres").alias("soil_pa"),
        (F.col("acres") > 0).alias("has_acres"),
    )
    complete = (F.count_distinct("land_class") == 2) & F.coalesce(F.bool_and("has_acres"), F.lit(False))

    def blend(c: str) -> Column:
        return F.when(
            complete & (F.count(c) == F.count(F.lit(1))), F.try_divide(exact_sum(F.col(c) * F.col("w")), exact_sum("w"))
        )

    blended = parts.agg(blend("ab_pa").alias("ab_pa"), blend("soil_pa").alias("soil_pa"))
    years = F.array(
        *[F.struct(F.lit(int(y)).alias("survey_year"), F.lit(float(a)).alias("acres")) for y, a in params.acres_by_year]
    )
    rows = blended.select("ab_pa", "soil_pa", F.explode(years).alias("y")).select(
        F.col("y.survey_year").alias("survey_year"),
        F.lit("Rangeland").alias("land_class"),
        F.col("y.acres").alias("acres"),
        (F.col("ab_pa") * F.col("y.acres")).alias("aboveground_t_c"),
        (F.col("soil_pa") * F.col("y.acres")).alias("soil_t_c"),
        F.lit(0.0).alias("n2o_t_co2e"),
    )
    return rows.withColumn("total_stock_t_c", F.col("aboveground_t_c") + F.col("soil_t_c"))


def working_lands_panel(working_lands: DataFrame, rangeland: DataFrame) -> DataFrame:
    """Farm-class rows (no totals) stacked with the rangeland rows."""
    farm = working_lands.where(F.col("land_class") != TOTAL).select(*PANEL_COLUMNS)
    return farm.unionByName(rangeland.select(*PANEL_COLUMNS))


def storage_intensity(panel: DataFrame) -> DataFrame:
    """Per-acre stocks and emissions; a null operand or zero acres gives null."""
    return panel.select(
        "survey_year",
        "land_class",
        "acres",
        safe_ratio("aboveground_t_c", "acres").alias("aboveground_per_acre"),
        safe_ratio("soil_t_c", "acres").alias("soil_per_acre"),
        safe_ratio("total_stock_t_c", "acres").alias("stock_per_acre"),
        safe_ratio("n2o_t_co2e", "acres").alias("n2o_per_acre"),
    )


def panel_to_long(panel: DataFrame, measures: Sequence[tuple[str, str]] = SERIES_MEASURES) -> DataFrame:
    """(survey_year, variable, land_class, value) rows, nulls kept."""
    renamed = panel.select("survey_year", "land_class", *[F.col(src).alias(name) for name, src in measures])
    return renamed.unpivot(
        ["survey_year", "land_class"], [name for name, _ in measures], "variable", "value"
    ).select(*SERIES_COLUMNS)


def with_all_class_rows(series: DataFrame, label: str = ALL_CLASSES) -> DataFrame:
    """Adds per (survey_year, variable) the sum over classes; null if any class value is null."""
    totals = series.groupBy("survey_year", "variable").agg(strict_sum("value").alias("value"))
    return series.unionByName(totals.withColumn("land_class", F.lit(label)).select(*SERIES_COLUMNS))


def observed_series(panel: DataFrame) -> DataFrame:
    return with_all_class_rows(panel_to_long(panel))


def series_to_wide(
    series: DataFrame,
    measures: Sequence[str] = tuple(name for name, _ in SERIES_MEASURES),
    classes: Sequence[str] = WIDE_CLASSES,
) -> DataFrame:
    """One row per survey_year, one ``<measure>_<class>`` column per listed measure and class.

    A conditional aggregate with the column list fixed up front, so the plan
    needs no extra pass to discover pivot values.
    """
    keyed = series.withColumn("_suffix", class_suffix_col("land_class"))
    cells = [
        F.max(F.when((F.col("variable") == m) & (F.col("_suffix") == c), F.col("value"))).alias(f"{m}_{c}")
        for m in measures
        for c in classes
    ]
    return keyed.groupBy("survey_year").agg(*cells)


def trend_coefficients(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of value on year per (variable, land_class), all-class rows excluded.

    With one distinct year the slope is 0 and the intercept the mean value.
    ``by`` names further keys that series are told apart by.
    """
    points = series.where((F.col("land_class") != ALL_CLASSES) & F.col("value").isNotNull())
    year = F.col("survey_year").cast("double")
    fitted = points.groupBy(*by, "variable", "land_class").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.regr_slope("value", year), F.lit(0.0)).alias("slope"),
        F.avg("value").alias("_mean_value"),
        F.avg(year).alias("_mean_year"),
    )
    return fitted.select(
        *by,
        "variable",
        "land_class",
        "n_points",
        "slope",
        (F.col("_mean_value") - F.col("slope") * F.col("_mean_year")).alias("intercept"),
    )


def evaluate_trends(coefficients: DataFrame, years: Column, year_name: str = "survey_year") -> DataFrame:
    """Each line evaluated at every year of the ``years`` array column, negatives kept."""
    return coefficients.select("variable", "land_class", "slope", "intercept", F.explode(years).alias(year_name)).select(
        F.col(year_name).cast("int").alias(year_name),
        "variable",
        "land_class",
        (F.col("intercept") + F.col("slope") * F.col(year_name)).alias("value"),
    )


def with_prediction_totals(predictions: DataFrame, year_name: str = "survey_year") -> DataFrame:
    totals = predictions.groupBy(year_name, "variable").agg(exact_sum("value").alias("value"))
    return predictions.unionByName(totals.withColumn("land_class", F.lit(ALL_CLASSES)).select(*predictions.columns))


def baseline_projection(coefficients: DataFrame, years: Sequence[int] = (2012, 2016, 2019, 2030)) -> DataFrame:
    predictions = evaluate_trends(coefficients, F.array(*[F.lit(int(y)) for y in years]))
    return with_prediction_totals(predictions).select(*SERIES_COLUMNS)


def annual_projection(coefficients: DataFrame, first_year: int = 2012, last_year: int = 2050) -> DataFrame:
    predictions = evaluate_trends(coefficients, F.sequence(F.lit(first_year), F.lit(last_year)), "year")
    return with_prediction_totals(predictions, "year").select("year", "variable", "land_class", "value")


def fit_vs_observed(observed: DataFrame, predicted: DataFrame) -> DataFrame:
    keys = ["survey_year", "variable", "land_class"]
    joined = observed.withColumnRenamed("value", "observed").join(
        predicted.withColumnRenamed("value", "fitted"), keys, "full"
    )
    return joined.select(*keys, "observed", "fitted", (F.col("observed") - F.col("fitted")).alias("residual"))


# ---------------------------------------------------------------------------
# Dashboard series


def display_label(c: Column) -> Column:
    """'total_allclasses' becomes 'Total (all classes)'; other labels are title-cased word by word."""
    return F.when(c == ALL_CLASSES, F.lit(ALL_CLASSES_DISPLAY)).otherwise(F.initcap(c))


def stock_series(series: DataFrame) -> DataFrame:
    """Series without 'net', plus total_stock = soilc + abvgc, with display labels."""
    kept = series.where(F.col("variable") != "net")
    stock = series.groupBy("survey_year", "land_class").agg(
        (
            F.max(F.when(F.col("variable") == "soilc", F.col("value")))
            + F.max(F.when(F.col("variable") == "abvgc", F.col("value")))
        ).alias("value")
    )
    both = kept.unionByName(stock.withColumn("variable", F.lit("total_stock")).select(*SERIES_COLUMNS))
    return both.select("survey_year", "variable", display_label(F.col("land_class")).alias("land_class"), "value")


def splice_forecast(observed: DataFrame, predicted: DataFrame, forecast_year: int = 2030) -> DataFrame:
    """Observed rows plus the forecast year's predictions; an observed row wins its key."""
    keys = ["survey_year", "variable", "land_class"]
    forecast = predicted.where(F.col("survey_year") == forecast_year).join(observed.select(*keys), keys, "left_anti")
    return observed.withColumn("is_forecast", F.lit(False)).unionByName(
        forecast.withColumn("is_forecast", F.lit(True))
    )


def composition_units(series: DataFrame, year: int = 2019, variable: str = "acres", units: int = 200) -> DataFrame:
    """Shares of one measure by class and whole units summing to ``units`` (largest remainder).

    Classes with a positive value take part; the missing units go one each
    to the largest remainders, ties to the alphabetically first class.
    """
    rows = series.where(
        (F.col("survey_year") == year) & (F.col("variable") == variable) & (F.col("land_class") != ALL_CLASSES)
    )
    group = Window.partitionBy("survey_year", "variable")
    part = F.coalesce(F.col("value") > 0, F.lit(False))
    total = exact_window_sum(F.when(part, F.col("value")), group)
    share = F.when(F.col("_part"), F.col("value") / F.col("_total"))
    scored = (
        rows.withColumn("_part", part)
        .withColumn("_total", total)
        .withColumn("share", share)
        .withColumn("_base", F.floor(F.col("share") * units))
        .withColumn("_rem", F.col("share") * units - F.col("_base"))
    )
    missing = F.lit(units) - F.sum("_base").over(group)
    order = Window.partitionBy("survey_year", "variable").orderBy(
        F.col("_part").desc(), F.col("_rem").desc(), F.col("land_class").asc()
    )
    ranked = scored.withColumn("_missing", missing).withColumn("_rank", F.row_number().over(order))
    unit_col = F.when(
        F.col("_part"), F.col("_base") + F.when(F.col("_rank") <= F.col("_missing"), 1).otherwise(0)
    ).otherwise(0)
    return ranked.select("land_class", "value", "share", unit_col.cast("int").alias("units"))


def pct_change(series: DataFrame, percent: bool = False, first_as_zero: bool = False) -> DataFrame:
    """Change from the previous survey year of the same (variable, land_class).

    A fraction by default; ``percent`` multiplies by 100, and
    ``first_as_zero`` gives the first year of each series 0 instead of null
    (the form dashboards plot).  The window is keyed by series, a few rows each.
    """
    w = Window.partitionBy("variable", "land_class").orderBy("survey_year")
    prev_year = F.lag("survey_year").over(w)
    prev_value = F.lag("value").over(w)
    change = F.try_divide(F.col("value") - F.col("previous_value"), F.col("previous_value"))
    if percent:
        change = change * F.lit(100.0)
    if first_as_zero:
        change = F.when(F.col("previous_year").isNull(), F.lit(0.0)).otherwise(change)
    return (
        series.withColumn("previous_year", prev_year)
        .withColumn("previous_value", prev_value)
        .select(
            *SERIES_COLUMNS,
            "previous_year",
            "previous_value",
            change.alias("pct_change"),
        )
    )


def backtest(observed: DataFrame, forecast_year: int = 2030) -> DataFrame:
    """Forecasts as they would have been made after each survey year, beside what was observed later.

    Each year's fit sees the observations up to that year only.  There are a
    handful of years, so every year takes a copy of its observations and all
    lines are fitted in one aggregate.
    """
    keys = ["as_of_year", "target_year", "variable"]
    years = observed.select("survey_year").distinct()
    as_of = years.select(F.col("survey_year").alias("as_of_year"))
    known = observed.join(F.broadcast(as_of), F.col("survey_year") <= F.col("as_of_year"))
    lines = trend_coefficients(known, by=["as_of_year"])

    forecast = years.sparkSession.range(1).select(F.lit(int(forecast_year)).alias("survey_year"))
    targets = years.unionByName(forecast).distinct().select(F.col("survey_year").alias("target_year"))
    classes = lines.join(F.broadcast(targets), F.col("target_year") > F.col("as_of_year")).select(
        *keys, "land_class", "n_points", (F.col("intercept") + F.col("slope") * F.col("target_year")).alias("forecast")
    )
    totals = classes.groupBy(*keys).agg(exact_sum("forecast").alias("forecast"))
    totals = totals.select(*keys, F.lit(ALL_CLASSES).alias("land_class"), F.lit(None).cast("long").alias("n_points"), "forecast")
    later = observed.select(F.col("survey_year").alias("target_year"), "variable", "land_class", F.col("value").alias("observed"))
    return classes.unionByName(totals).join(later, ["target_year", "variable", "land_class"], "left").select(
        *keys, "land_class", "n_points", "forecast", "observed"
    )
