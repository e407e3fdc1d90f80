"""Physical-plan checks: lookups are broadcast, filters reach the scan, no Python evaluation, no global pixel windows."""

from __future__ import annotations

import re

from terracarbon.jobs import estimates, inventory, maps, reports

from .conftest import data_root


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def _window_partitions(plan: str) -> list[str]:
    """The partition spec of every Window node ('' when the window has none)."""
    args = re.findall(r"\(\d+\) Window\nInput \[\d+\]: .*\nArguments: (.*)", plan)
    return [re.search(r"\], \[([^\]]*)\]", a).group(1) if re.search(r"\], \[([^\]]*)\]", a) else "" for a in args]


def test_ledger_plan_broadcasts_lookups_and_stays_in_the_jvm(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(spark, inventory.ledger_for(spark, data_root("sf0.001"), [2016]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" in plan  # pixel tables are joined by shuffle, not broadcast
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = _window_partitions(plan)
    assert windows and all(w.startswith("pointid") for w in windows)
    assert "PushedFilters: [IsNotNull(survey_year), In(survey_year, [2016])" in plan or "EqualTo(survey_year,2016)" in plan


def test_column_pruning_reaches_the_survey_scan(spark):
    plan = _plan(spark, inventory.run_normalize_survey(spark, data_root("sf0.001")))
    scans = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert scans and all("crop_list" not in s and "organic" not in s for s in scans)


def test_raster_is_one_aggregate_without_python(spark):
    plan = _plan(spark, maps.raster_for(spark, data_root("sf0.001")))
    assert "EvalPython" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_no_python_in_report_and_estimate_plans(spark):
    root = data_root("sf0.001")
    for df in (
        reports.run_land_class_transitions(spark, root),
        reports.run_source_split_summary(spark, root),
        estimates.run_approx_stock_quantiles(spark, root),
        estimates.run_approx_distinct_strata(spark, root),
    ):
        plan = _plan(spark, df)
        assert "EvalPython" not in plan
        assert all(w for w in _window_partitions(plan))


def test_transitions_join_pixels_on_id_not_class(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(spark, reports.run_land_class_transitions(spark, data_root("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Exchange\nInput.*\nArguments: hashpartitioning\(([^)]*)\)", plan)
    assert exchanges
    assert not any(e.strip().startswith("land_class") for e in exchanges)
