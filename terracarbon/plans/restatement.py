"""The inventory as it stood at each turn of the year, from one pass over the deliveries.

A delivery counts from the first 1 January after it was loaded until the one
from which a later delivery of the same pixel and survey year counts.  Each
such interval is a gain of its land class where it begins and a loss where it
ends.  Summed up over time, gains and losses give every date's inventory, so
the ledger is built once, over the intervals, and not once per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_FACTORS, Factors
from terracarbon.functions.columns import EXACT_SUM_TYPE, acres_of
from terracarbon.plans import inventory as inv

INTERVAL = ["survey_year", "from_year", "to_year"]


def _first_january_after(time: str):
    """Year whose 1 January, 00:00 UTC, is the first after a time, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), days)) + 1


def valid_deliveries(survey: DataFrame) -> DataFrame:
    """Deliveries with ``from_year`` and ``to_year`` (null: still current); those never current on a 1 January go."""
    rows = survey.select("objectid", "survey_year", "ag_class", "nitrogren_", "loaded_at").withColumn(
        "from_year", _first_january_after("loaded_at")
    )
    last = F.max_by(F.struct("ag_class", "nitrogren_", "loaded_at"), "loaded_at").alias("row")
    rows = rows.repartition("objectid").groupBy("objectid", "survey_year", "from_year").agg(last)
    following = F.lead("from_year").over(Window.partitionBy("objectid", "survey_year").orderBy("from_year"))
    return rows.withColumn("to_year", following).select("objectid", *INTERVAL, "row.*")


def survey_intervals(deliveries: DataFrame, rules: inv.SurveyRules = inv.DEFAULT_RULES) -> DataFrame:
    """The survey's rules applied to every delivery, whose interval stays with it."""
    # The rules pass the loading time through; it is not needed any more and carries the interval.
    carried = deliveries.withColumn("loaded_at", F.struct("from_year", "to_year"))
    return inv.apply_survey_rules(carried, rules).select("*", "loaded_at.*").drop("loaded_at")


def inventory_as_published(ledger: DataFrame, survey: DataFrame, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
    """Inventory per survey year and ``as_of`` date, from a ledger keyed by survey year and interval."""
    measures = inv.INVENTORY_MEASURES
    gain = F.struct(F.col("from_year").alias("at"), F.lit(1).alias("sign"))
    loss = F.struct(F.col("to_year").alias("at"), F.lit(-1).alias("sign"))
    turns = ledger.select(
        "survey_year", "land_class", *[F.col(m).cast(EXACT_SUM_TYPE).alias(m) for m in measures], F.explode(F.array(gain, loss)).alias("turn")
    ).where("turn.at is not null")
    # Years and classes are few, so from here on there are only some hundred rows.
    changes = turns.groupBy("survey_year", "land_class", F.col("turn.at").alias("at")).agg(
        F.sum("turn.sign").alias("pixels"),
        *[F.sum(F.when(F.col("turn.sign") > 0, F.col(m)).otherwise(-F.col(m))).alias(m) for m in measures],
    )
    spans = survey.groupBy("survey_year").agg(
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    spans = spans.select(
        F.col("survey_year").alias("year"),
        _first_january_after("first").alias("first"),
        F.max(_first_january_after("last")).over(Window.partitionBy(F.lit(0))).alias("last"),
    )
    dates = spans.select("year", F.explode(F.sequence("first", "last")).alias("as_of_year"))
    so_far = changes.join(F.broadcast(dates), (F.col("survey_year") == F.col("year")) & (F.col("at") <= F.col("as_of_year")))
    classes = so_far.groupBy("survey_year", F.make_date("as_of_year", F.lit(1), F.lit(1)).alias("as_of"), "land_class").agg(
        F.sum("pixels").alias("pixels"),
        *[F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias(m) for m in measures],
    )
    classes = classes.where("pixels > 0").withColumn("acres", acres_of("pixels", factors.pixel_m2, factors.acre_m2))
    return inv.inventory_of_classes(classes, ["survey_year", "as_of"], factors)
