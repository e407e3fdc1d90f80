"""Properties of the summaries on generated ledgers: totals add up and results ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terracarbon.plans import inventory as inv

CLASSES = ["Developed", "Shrubland", "Orchard", None, "Row Crop"]
VALUES = st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False).map(lambda v: round(v, 6)))
# Made-up ledger rows: (pointid, land_class, aboveground, soil, n2o, source)
ROWS = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=10**9),
        st.sampled_from(CLASSES),
        VALUES,
        VALUES,
        st.floats(min_value=0, max_value=1, allow_nan=False).map(lambda v: round(v, 6)),
        st.sampled_from(["calag", "landfire"]),
    ),
    min_size=1,
    max_size=40,
)
SCHEMA = "pointid BIGINT, land_class STRING, aboveground_t_c DOUBLE, soil_t_c DOUBLE, n2o_t_co2e DOUBLE, source STRING"
QUICK = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@QUICK
@given(rows=ROWS)
def test_total_row_is_the_sum_of_classes(spark, rows):
    out = inv.class_inventory(spark.createDataFrame(rows, SCHEMA)).collect()
    classes = [r for r in out if r.land_class != "Total"]
    total = [r for r in out if r.land_class == "Total"]
    assert len(total) == 1
    assert total[0].pixels == len(rows) == sum(r.pixels for r in classes)
    for measure in ("aboveground_t_c", "soil_t_c", "n2o_t_co2e", "total_stock_t_c"):
        assert abs(getattr(total[0], measure) - sum(getattr(r, measure) for r in classes)) <= 1e-6


@QUICK
@given(rows=ROWS)
def test_results_do_not_depend_on_partitioning(spark, rows):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
        return sorted(inv.class_inventory(df).collect(), key=lambda r: str(r.land_class))

    try:
        one, many = run(1), run(7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many
