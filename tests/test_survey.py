"""Survey jobs against reference SQL, plus merge, stream and restart laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terracarbon.jobs import survey as J
from terracarbon.plans import survey as sv
from terracarbon.streaming import survey as st
from terracarbon.streaming.survey import run_farm_acreage_stream, run_load_monitor_stream

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("survey_ingest", J.run_survey_ingest, J.SURVEY_INGEST_SQL, ["objectid", "survey_year", "loaded_at"]),
    ("survey_upsert", J.run_survey_upsert, J.SURVEY_UPSERT_SQL, ["objectid", "survey_year"]),
    ("late_correction_report", J.run_late_correction_report, J.LATE_CORRECTION_REPORT_SQL, ["survey_year", "first_class", "current_class"]),
    ("layer_key_audit", J.run_layer_key_audit, J.LAYER_KEY_AUDIT_SQL, ["table_name", "id_column"]),
    ("survey_load_monitor", J.run_survey_load_monitor, J.SURVEY_LOAD_MONITOR_SQL, ["window_start", "survey_year"]),
    ("survey_stream_farm_acreage", J.run_survey_stream_farm_acreage, J.SURVEY_STREAM_FARM_ACREAGE_SQL, ["survey_year", "ag_class"]),
    ("ledger_incremental_refresh", J.run_ledger_incremental_refresh, J.LEDGER_INCREMENTAL_REFRESH_SQL, ["survey_year", "pointid"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, key):
    root = data_root(dataset)
    got = job(spark, root).toPandas()
    expected = duck_frame(root, sql)
    assert_same_rows(got, expected, key, rel=1e-9, abs_tol=1e-6)
    again = job(spark, root).toPandas()
    assert_same_rows(again, expected, key, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("cutoff", [dt.datetime(2013, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)])
def test_upsert_does_not_depend_on_cutoff(spark, tmp_path, cutoff):
    root = data_root("odd")
    got = J.run_survey_upsert(spark, root, cutoff=cutoff, out=str(tmp_path)).toPandas()
    assert_same_rows(got, duck_frame(root, J.SURVEY_UPSERT_SQL), ["objectid", "survey_year"])


def _deliveries_by_year(spark, root, folder):
    """Split the deliveries into one file per delivery year, oldest written first."""
    survey = spark.read.parquet(f"{root}/farm_survey.parquet")
    years = sorted(r[0] for r in survey.select(F.year("loaded_at")).distinct().collect())
    for y in years:
        survey.where(F.year("loaded_at") == y).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{y}")
    return years


def test_streams_in_arrival_order_match_batch(spark, tmp_path):
    root = data_root("odd")
    survey = spark.read.parquet(f"{root}/farm_survey.parquet")
    source = tmp_path / "deliveries"
    source.mkdir()
    years = _deliveries_by_year(spark, root, str(tmp_path))
    # Files arrive one year at a time; each run drains what has arrived so far.
    for i, y in enumerate(years):
        part = next((tmp_path / "staging" / str(y)).glob("part-*.parquet"))
        part.rename(source / f"delivery-{i:03d}.parquet")
        if i in (0, len(years) // 2):
            run_farm_acreage_stream(spark, str(source), str(tmp_path / "acreage"), max_files_per_trigger=1)
            run_load_monitor_stream(spark, str(source), str(tmp_path / "monitor"), max_files_per_trigger=1)
    acreage = run_farm_acreage_stream(spark, str(source), str(tmp_path / "acreage"), max_files_per_trigger=1)
    monitor = run_load_monitor_stream(spark, str(source), str(tmp_path / "monitor"), max_files_per_trigger=1)
    assert survey.count() == monitor.agg(F.sum("row_count")).first()[0]
    assert_same_rows(acreage.toPandas(), duck_frame(root, J.SURVEY_STREAM_FARM_ACREAGE_SQL), ["survey_year", "ag_class"])
    assert_same_rows(monitor.toPandas(), duck_frame(root, J.SURVEY_LOAD_MONITOR_SQL), ["window_start", "survey_year"])


def test_stream_stopped_mid_way_resumes_without_double_counting(spark, tmp_path, monkeypatch):
    root = data_root("sf0.001")
    source = tmp_path / "deliveries"
    source.mkdir()
    years = _deliveries_by_year(spark, root, str(tmp_path))
    for i, y in enumerate(years):
        part = next((tmp_path / "staging" / str(y)).glob("part-*.parquet"))
        part.rename(source / f"delivery-{i:03d}.parquet")
    acreage_out = str(tmp_path / "acreage")
    monitor_out = str(tmp_path / "monitor")
    real_merge = st.CurrentSurvey.merge
    calls = []

    def flaky_merge(self, batch, note="merge", watermark=None):
        calls.append(note)
        if len(calls) == 3:
            raise RuntimeError("stopped")  # made-up stop for the test
        return real_merge(self, batch, note, watermark)

    monkeypatch.setattr(st.CurrentSurvey, "merge", flaky_merge)
    with pytest.raises(Exception):
        run_farm_acreage_stream(spark, str(source), acreage_out, max_files_per_trigger=1)
    monkeypatch.setattr(st.CurrentSurvey, "merge", real_merge)
    acreage = run_farm_acreage_stream(spark, str(source), acreage_out, max_files_per_trigger=1)
    assert_same_rows(acreage.toPandas(), duck_frame(root, J.SURVEY_STREAM_FARM_ACREAGE_SQL), ["survey_year", "ag_class"])
    monitor = run_load_monitor_stream(spark, str(source), monitor_out, max_files_per_trigger=2)
    assert_same_rows(monitor.toPandas(), duck_frame(root, J.SURVEY_LOAD_MONITOR_SQL), ["window_start", "survey_year"])


def test_bucket_count_is_fixed_when_the_table_is_created(spark, tmp_path):
    from terracarbon.sources.keyed_table import BUCKETS_CONF

    root = data_root("sf0.001")
    expected = duck_frame(root, J.SURVEY_UPSERT_SQL)
    spark.conf.set(BUCKETS_CONF, "4")
    try:
        got = J.run_survey_upsert(spark, root, out=str(tmp_path)).toPandas()
        assert sorted(got.columns) == sorted(expected.columns)
        spark.conf.set(BUCKETS_CONF, "32")
        again = J.run_survey_upsert(spark, root, out=str(tmp_path)).toPandas()
    finally:
        spark.conf.unset(BUCKETS_CONF)
    assert_same_rows(again, expected, ["objectid", "survey_year"])
    folders = {p.name for p in tmp_path.glob("cutoff=*/rows/v=*/survey_year=*/bucket=*")}
    assert folders and folders <= {f"bucket={b}" for b in range(4)}


def test_validation_deals_deliveries_over_more_tasks_as_they_grow(spark, monkeypatch):
    """Made-up deliveries: the rows of one task stay bounded and one shuffle serves the whole validation."""
    rows = "id AS objectid, 2016 AS survey_year, 'Orchard' AS ag_class, 'NA' AS nitrogren_, '' AS organic, '' AS crop_list"
    survey = spark.range(3000).selectExpr(*rows.split(", "), "timestamp_seconds(id) AS loaded_at")
    monkeypatch.setattr(sv, "ROWS_PER_TASK", 100)
    validated = sv.validate_deliveries(survey.unionByName(survey))
    assert validated.rdd.getNumPartitions() == 60
    assert validated.where("is_current AND copies = 2").count() == 3000


def test_merged_rows_are_handed_over_before_they_count(spark, tmp_path):
    """A made-up delivery and its correction: what builds on the survey gets the current row as written."""
    row = "1L AS objectid, 2016 AS survey_year, '{}' AS ag_class, 'NA' AS nitrogren_, '' AS organic, '' AS crop_list, timestamp_seconds({}) AS loaded_at"
    batch = spark.range(1).selectExpr(*row.format("Orchard", 1).split(", "))
    batch = batch.unionByName(spark.range(1).selectExpr(*row.format("Vineyard", 2).split(", ")))
    survey, seen = st.CurrentSurvey(spark, str(tmp_path / "survey"), with_counts=False), []
    survey.merge(batch, before_commit=lambda rows: seen.append((rows.first()["ag_class"], survey.rows().count())))
    assert seen == [("Vineyard", 0)]
    assert survey.rows().count() == 1
