"""Estimates: approximate quantiles and distinct counts, sampled inventories and simple learned models.

Everything is an aggregate with bounded state per group, so it runs in one
pass at any scale:

* quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group);
* distinct counts use ``hll_sketch_agg`` (an HLL sketch per group, exact for
  small counts, about 1 % error at lgK 14 for large ones);
* samples are drawn by hashing the pixel id, so a sample is the same on
  every run and every partitioning;
* the models are grouped medians and smoothed frequency tables: a few rows
  per feature combination, learned with ``groupBy`` and applied with a
  size-checked broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_FACTORS, Factors
from terracarbon.functions.columns import acres_of, exact_sum
from terracarbon.operators.lookup import sized_broadcast

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14
_TWO_53 = float(2**53)


def unit_hash(c: Column, seed: int = 0) -> Column:
    """A uniform number in [0, 1) from a column value and a seed; stable across runs."""
    return F.pmod(F.xxhash64(c, F.lit(int(seed))), F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def holdout_flag(c: Column, share: float = 0.2, seed: int = 17) -> Column:
    """True for the hold-out share of ids."""
    return unit_hash(c, seed) < F.lit(float(share))


# ---------------------------------------------------------------------------
# Approximate summaries


def stock_quantiles(ledger: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Exact counts and approximate quantiles of per-pixel total stock per land class."""
    stock = F.when(
        F.col("aboveground_t_c").isNotNull() & F.col("soil_t_c").isNotNull(),
        F.col("aboveground_t_c") + F.col("soil_t_c"),
    )
    values = ledger.where(F.col("land_class").isNotNull()).select("land_class", stock.alias("_stock"))
    agg = values.where(F.col("_stock").isNotNull()).groupBy("land_class").agg(
        F.count(F.lit(1)).alias("pixels"),
        F.percentile_approx("_stock", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("land_class", "pixels", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(overlay: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct pixels and stratum keys per (survey_year, land_class)."""
    return overlay.groupBy("survey_year", "land_class").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pointid", lg_k)).alias("pixels"),
        F.hll_sketch_estimate(F.hll_sketch_agg("stratum_key", lg_k)).alias("strata"),
    )


# ---------------------------------------------------------------------------
# Sampled inventory (Horvitz-Thompson under Bernoulli sampling)

Z_95 = 1.959963984540054


def sampled_inventory(
    ledger: DataFrame, fraction: float = 0.1, seed: int = 0, factors: Factors = DEFAULT_FACTORS, z: float = Z_95
) -> DataFrame:
    """Class pixels, acres and total stock estimated from a hashed Bernoulli sample of pixels.

    Every pixel enters the sample with probability ``fraction``.  Totals are
    sample sums divided by the fraction; the variance estimate is
    (1 - f) / f^2 x sum of y^2 over the sample, and the interval is the
    estimate plus or minus z standard errors.  With fraction 1 the estimates
    are the exact totals and the intervals have zero width.
    """
    f = float(fraction)
    stock = F.coalesce(F.col("aboveground_t_c"), F.lit(0.0)) + F.coalesce(F.col("soil_t_c"), F.lit(0.0))
    sample = ledger.where(unit_hash(F.col("pointid"), seed) < F.lit(f)).select("land_class", stock.alias("_y"))
    sums = sample.groupBy("land_class").agg(
        F.count(F.lit(1)).alias("sample_pixels"),
        exact_sum("_y").alias("_sy"),
        exact_sum(F.col("_y") * F.col("_y")).alias("_syy"),
    )
    scale = F.lit(1.0 / f)
    var_factor = F.lit((1.0 - f) / (f * f))
    acre = acres_of(F.lit(1), factors.pixel_m2, factors.acre_m2)
    est_pixels = F.col("sample_pixels") * scale
    se_pixels = F.sqrt(F.col("sample_pixels").cast("double") * var_factor)
    est_stock = F.col("_sy") * scale
    se_stock = F.sqrt(F.col("_syy") * var_factor)
    zc = F.lit(float(z))
    return sums.select(
        "land_class",
        "sample_pixels",
        F.lit(f).alias("sampling_fraction"),
        est_pixels.alias("est_pixels"),
        (est_pixels * acre).alias("est_acres"),
        ((est_pixels - zc * se_pixels) * acre).alias("est_acres_low"),
        ((est_pixels + zc * se_pixels) * acre).alias("est_acres_high"),
        est_stock.alias("est_stock_t_c"),
        (est_stock - zc * se_stock).alias("est_stock_low"),
        (est_stock + zc * se_stock).alias("est_stock_high"),
    )


# ---------------------------------------------------------------------------
# Soil carbon imputation: grouped medians with back-off


@dataclass(frozen=True)
class MedianModel:
    """Median label per value of each feature level, and the overall median."""

    levels: tuple
    medians: DataFrame  # (level, key, median, n)
    overall: float
    weight: float


def fit_soil_medians(
    train: DataFrame, levels: Sequence[str] = ("evt_name", "type_group"), weight: float = 30.0, label: str = "soc0_30"
) -> MedianModel:
    """Learn medians per feature value, each with the number of pixels behind it.

    A coarser level's prediction counts as much as ``weight`` pixels against
    them, so medians of few pixels lean on the coarser level.

    Medians minimise absolute error, which is how imputations are judged.
    The overall median is one number and is brought to the driver as such.
    """
    parts = [
        train.groupBy(F.col(level).alias("key"))
        .agg(F.percentile_approx(label, 0.5, QUANTILE_ACCURACY).alias("median"), F.count(F.lit(1)).alias("n"))
        .where("median IS NOT NULL")
        .select(F.lit(level).alias("level"), "key", "median", "n")
        for level in levels
    ]
    medians = parts[0]
    for p in parts[1:]:
        medians = medians.unionByName(p)
    overall = train.agg(F.percentile_approx(label, 0.5, QUANTILE_ACCURACY)).first()[0]
    return MedianModel(tuple(levels), medians, 0.0 if overall is None else float(overall), float(weight))


def apply_soil_medians(targets: DataFrame, model: MedianModel, upper: float) -> DataFrame:
    """Prediction per row in [0, upper]: the overall median, drawn towards that of each level, coarsest first.

    A null feature value is a value of its own (matched null-safely).
    """
    out = targets
    pred = F.lit(model.overall)
    for i, level in reversed(list(enumerate(model.levels))):
        lut = model.medians.where(F.col("level") == level).select(
            F.col("key").alias(f"_k{i}"), F.col("median").alias(f"_m{i}"), F.col("n").alias(f"_n{i}")
        )
        out = out.join(sized_broadcast(lut), F.col(level).eqNullSafe(F.col(f"_k{i}")), "left")
        drawn = (F.col(f"_n{i}") * F.col(f"_m{i}") + model.weight * pred) / (F.col(f"_n{i}") + model.weight)
        pred = F.coalesce(drawn, pred)
    return out.withColumn("predicted_soc0_30", F.least(F.greatest(pred, F.lit(0.0)), F.lit(float(upper))))


# ---------------------------------------------------------------------------
# Farm status forecast: smoothed frequency tables with back-off


@dataclass(frozen=True)
class FrequencyModel:
    """Farm counts per feature combination at several levels, finest first."""

    levels: tuple
    counts: tuple  # one DataFrame (f0.., n, k) per level
    overall: float
    prior_weight: float


def fit_farm_table(train: DataFrame, levels: Sequence[Sequence[str]], prior_weight: float = 2.0) -> FrequencyModel:
    """Count pixels and farm pixels per combination of each level's features (one grouped aggregate each)."""
    overall = train.agg(F.avg(F.col("label").cast("double"))).first()[0]
    counts = tuple(
        train.groupBy(*[F.col(c).alias(f"f{j}") for j, c in enumerate(cols)]).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("int")).alias("k")
        )
        for cols in levels
    )
    return FrequencyModel(tuple(tuple(c) for c in levels), counts, 0.5 if overall is None else float(overall), float(prior_weight))


def apply_farm_table(rows: DataFrame, model: FrequencyModel) -> DataFrame:
    """farm_probability per row, shrunk from coarse to fine: (k + w x p_coarser) / (n + w)."""
    prob = F.lit(model.overall)
    out = rows
    w = F.lit(model.prior_weight)
    for i in reversed(range(len(model.levels))):
        cols = model.levels[i]
        lut = model.counts[i].select(
            *[F.col(f"f{j}").alias(f"_l{i}_{j}") for j in range(len(cols))],
            F.col("n").alias(f"_n{i}"),
            F.col("k").alias(f"_k{i}"),
        )
        cond = None
        for j, c in enumerate(cols):
            term = F.col(c).eqNullSafe(F.col(f"_l{i}_{j}"))
            cond = term if cond is None else cond & term
        out = out.join(sized_broadcast(lut), cond, "left")
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("double")
        k = F.coalesce(F.col(f"_k{i}"), F.lit(0)).cast("double")
        out = out.withColumn(f"_p{i}", (k + w * prob) / (n + w))
        prob = F.col(f"_p{i}")
    return out.withColumn("farm_probability", prob)
