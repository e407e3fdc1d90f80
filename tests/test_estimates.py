"""Approximate summaries, sampled inventory and learned models against exact or held-out answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terracarbon.jobs import estimates as J
from terracarbon.jobs import ledger_sql
from terracarbon.plans import estimates as est

from .conftest import assert_same_rows, data_root, duck_frame

LEDGER_2016 = ledger_sql.LEDGER_CTES + "SELECT * FROM ledger WHERE survey_year = 2016"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, dataset):
    root = data_root(dataset)
    got = J.run_approx_stock_quantiles(spark, root).toPandas()
    ledger = duck_frame(root, LEDGER_2016)
    ledger = ledger[ledger.land_class.notna() & ledger.aboveground_t_c.notna() & ledger.soil_t_c.notna()]
    ledger = ledger.assign(stock=ledger.aboveground_t_c + ledger.soil_t_c)
    groups = {k: sorted(v.stock) for k, v in ledger.groupby("land_class")}
    assert set(got.land_class) == set(groups)
    for rec in got.itertuples(index=False):
        values = groups[rec.land_class]
        n = len(values)
        assert rec.pixels == n
        for q, v in ((0.1, rec.p10), (0.5, rec.p50), (0.9, rec.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (rec.land_class, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


OVERLAY_COUNTS = (
    ledger_sql.LEDGER_CTES
    + """SELECT survey_year, land_class, count(DISTINCT pointid) AS pixels, count(DISTINCT stratum_key) AS strata
FROM overlay WHERE survey_year IN (2012, 2016, 2019) GROUP BY ALL"""
)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_estimates_within_tolerance(spark, dataset):
    root = data_root(dataset)
    got = J.run_approx_distinct_strata(spark, root).toPandas()
    exact = duck_frame(root, OVERLAY_COUNTS)
    assert len(got) == len(exact)
    merged = got.merge(exact, on=["survey_year", "land_class"], suffixes=("", "_exact"), how="outer")
    for rec in merged.itertuples(index=False):
        for est_v, true_v in ((rec.pixels, rec.pixels_exact), (rec.strata, rec.strata_exact)):
            if true_v < 100:
                assert est_v == true_v
            else:
                assert abs(est_v - true_v) <= 0.05 * true_v


def test_full_sample_is_exact(spark):
    root = data_root("odd")
    got = J.run_sampled_inventory_estimate(spark, root, fraction=1.0).toPandas()
    exact = duck_frame(
        root,
        ledger_sql.LEDGER_CTES
        + """SELECT land_class, count(*) AS n, sum(coalesce(aboveground_t_c, 0) + coalesce(soil_t_c, 0)) AS stock
        FROM ledger WHERE survey_year = 2016 GROUP BY land_class""",
    )
    merged = got.merge(exact, on="land_class", how="outer")
    assert len(merged) == len(got) == len(exact)
    for rec in merged.itertuples(index=False):
        assert rec.est_pixels == rec.n
        assert rec.est_stock_t_c == pytest.approx(rec.stock, rel=1e-9)
        assert rec.est_stock_low == pytest.approx(rec.est_stock_high, rel=1e-12)


def test_half_sample_matches_hand_computation(spark):
    root = data_root("odd")
    f = 0.5
    got = J.run_sampled_inventory_estimate(spark, root, fraction=f, seed=3).toPandas()
    got = got.assign(land_class=got.land_class.fillna("<null>")).set_index("land_class")
    ledger = J.ledger_for(spark, root, [2016])
    sample = ledger.where(est.unit_hash(F.col("pointid"), 3) < f).select(
        "land_class", (F.coalesce("aboveground_t_c", F.lit(0.0)) + F.coalesce("soil_t_c", F.lit(0.0))).alias("y")
    ).toPandas()
    sample = sample.assign(land_class=sample.land_class.fillna("<null>"))
    assert len(got) == sample.land_class.nunique()
    for cls, part in sample.groupby("land_class"):
        row = got.loc[cls]
        assert row.sample_pixels == len(part)
        assert row.est_stock_t_c == pytest.approx(part.y.sum() / f, rel=1e-9)
        se = math.sqrt((1 - f) / f**2 * (part.y**2).sum())
        assert row.est_stock_high - row.est_stock_t_c == pytest.approx(est.Z_95 * se, rel=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_soil_imputation_beats_group_means_on_holdout(spark, dataset):
    root = data_root(dataset)
    pixels = J.soil_frame(spark, root)
    labelled = pixels.where(F.col("soc0_30").isNotNull()).withColumn("_hold", est.holdout_flag(F.col("pointid")))
    train, hold = labelled.where(~F.col("_hold")), labelled.where(F.col("_hold"))
    pred = J.impute_soil(hold, train).join(hold.select("pointid", "soc0_30").distinct(), "pointid")
    mae = pred.agg(F.avg(F.abs(F.col("predicted_soc0_30") - F.col("soc0_30")))).first()[0]
    means = train.groupBy("type_group").agg(F.avg("soc0_30").alias("mu"))
    overall = train.agg(F.avg("soc0_30")).first()[0]
    base = hold.join(means, hold["type_group"].eqNullSafe(means["type_group"]), "left").select(
        F.abs(F.coalesce("mu", F.lit(overall)) - F.col("soc0_30")).alias("e")
    )
    assert mae <= base.agg(F.avg("e")).first()[0]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_soil_imputation_covers_every_target(spark, dataset):
    root = data_root(dataset)
    got = J.run_soil_carbon_imputation(spark, root).toPandas()
    targets = duck_frame(
        root,
        ledger_sql.LEDGER_CTES
        + """SELECT DISTINCT s.pointid FROM stack s LEFT JOIN soil_points p ON p.pointid = s.pointid
        WHERE s.pointid IS NOT NULL AND p.soc0_30 IS NULL""",
    )
    top = duck_frame(root, "SELECT max(soc0_30) AS m FROM soil_points").m[0]
    assert sorted(got.pointid) == sorted(targets.pointid)
    assert got.predicted_soc0_30.notna().all()
    assert ((got.predicted_soc0_30 >= 0) & (got.predicted_soc0_30 <= top)).all()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_farm_forecast_beats_persistence_on_holdout(spark, dataset):
    root = data_root(dataset)
    frame = J.farm_frame(spark, root).withColumn("_hold", est.holdout_flag(F.col("pointid")))
    train, hold = frame.where(~F.col("_hold")), frame.where(F.col("_hold"))
    scored = J.forecast_farm(hold, train).join(hold.select("pointid", "label", "f16"), "pointid")
    acc = scored.agg(F.avg((F.col("is_farm") == F.col("label")).cast("double"))).first()[0]
    persist = scored.agg(
        F.avg(((~F.col("f16").isin("landfire", "absent")) == F.col("label")).cast("double"))
    ).first()[0]
    assert acc >= persist


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_farm_forecast_covers_2019_overlay(spark, dataset):
    root = data_root(dataset)
    got = J.run_farm_class_forecast(spark, root).toPandas()
    pixels = duck_frame(root, ledger_sql.LEDGER_CTES + "SELECT pointid FROM overlay WHERE survey_year = 2019")
    assert sorted(got.pointid) == sorted(pixels.pointid)
    assert ((got.farm_probability >= 0) & (got.farm_probability <= 1)).all()
    assert (got.is_farm == (got.farm_probability >= 0.5)).all()
