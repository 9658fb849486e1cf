"""Summaries of trips that are stored for others to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.plans.reports import union_all

#: Namespace of the stored summaries.
NAMESPACE = "nycdata_gold"
#: The fewest trips that a published group may hold.
SMALLEST_GROUP = 10


def exact_sum(column: str) -> Column:
    """A sum that does not depend on the order of the rows, so that reruns agree."""
    return F.sum(F.col(column).try_cast("decimal(28,8)"))


def trip_mart(trips: DataFrame) -> DataFrame:
    """Trips of all feeds by date, hour, payment and rate; NULL is a value of its own in each."""
    sums = {"distance": "distance", "fare": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "takings": "total_amount"}
    return trips.groupBy("feed", F.to_date("pickup_at").alias("pickup_date"), "hour_of_day", "payment_desc", "rate_desc").agg(
        F.count("*").alias("trips"),
        F.sum("passengers").alias("passengers"),
        *(exact_sum(column).cast("double").alias(name) for name, column in sums.items()),
    )


def period_start(at: str, unit: str) -> Column:
    """First moment of the hour, day, month or year that holds a wall-clock time."""
    parts = [F.year(at), F.month(at), F.dayofmonth(at), F.hour(at)]
    known = ["year", "month", "day", "hour"].index(unit) + 1
    first = [F.lit(1), F.lit(1), F.lit(1), F.lit(0)]
    return F.make_timestamp_ntz(*parts[:known], *first[known:], F.lit(0), F.lit(0))


def hourly_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow ``trips`` (with ``pu_zone`` and ``do_zone``), each once, by pickup hour and both zones, with their boroughs."""
    trips = trips.where("pickup_datetime IS NOT NULL").dropDuplicates(["trip_id"])
    known = zones.where("Borough != 'Unknown' AND LocationID IS NOT NULL")
    for end in ("pu", "do"):
        trips = trips.join(known.select(F.col("LocationID").alias(f"{end}_zone"), F.col("Borough").alias(f"{end}_borough")), f"{end}_zone")
    return trips.groupBy(
        period_start("pickup_datetime", "hour").alias("period_start"), "pu_zone", "do_zone", "pu_borough", "do_borough"
    ).agg(F.count("*").alias("trips"), F.count("total_amount").alias("priced"), exact_sum("total_amount").alias("total"))


def public_groups(flows: DataFrame) -> DataFrame:
    """Groups of trips large enough to be published, each trip in the finest one that is.

    ``flows`` are stored rows of ``hourly_flows``. Groups that are too small are put
    together by borough and date, then month, then year; what is too small even then
    is withheld.
    """
    published, groups = [], flows
    places = [F.col("pu_zone").cast("string"), F.col("do_zone").cast("string")]
    for level, unit in enumerate(["hour", "day", "month", "year"], 1):
        if level > 1:
            places = [F.col("pu_borough"), F.col("do_borough")]
            groups = groups.groupBy(period_start("period_start", unit).alias("period_start"), "pu_borough", "do_borough").agg(
                *(F.sum(name).cast(flows.schema[name].dataType).alias(name) for name in ("trips", "priced", "total"))
            )
        published.append(
            groups.where(F.col("trips") >= SMALLEST_GROUP).select(
                F.lit(level).alias("level"),
                "period_start",
                places[0].alias("from_place"),
                places[1].alias("to_place"),
                "trips",
                F.try_divide(F.col("total").cast("double"), F.col("priced")).alias("avg_total"),
            )
        )
        groups = groups.where(F.col("trips") < SMALLEST_GROUP)
    return union_all(published)
