"""Aggregate: ride counts over a silver table.

Each report is one (report, label, rides) row per group. All groupings of a
feed come from one grouping-sets aggregation, so the silver table is read
once; the year row is folded from the same aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import year_range
from ridelake.plans.feeds import FeedSpec

REPORT_COLUMNS = ["report", "label", "rides"]


def _in_year(spec: FeedSpec, year: int):
    return F.coalesce(year_range(spec.pickup, year), F.lit(False))


def rides_by_season(silver: DataFrame, known: bool = False) -> DataFrame:
    """Rows per season; with ``known`` the NULL season (non-trip rows) is left out."""
    if known:
        silver = silver.dropna(how="any", subset=["season"])
    return silver.groupBy("season").count()


def rides_by_weekday(silver: DataFrame) -> DataFrame:
    """Rows per pickup weekday; NULL (lookup-only rows, missing pickups) is a group."""
    return silver.groupBy("pick_up_of_the_week").count()


def years_present(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Distinct pickup years after removing non-trip rows; may include NULL."""
    return silver.dropna(how="any", subset=["season"]).select(F.year(spec.pickup).alias("year")).distinct()


def rides_in_year(silver: DataFrame, spec: FeedSpec, year: int | None = None) -> DataFrame:
    """Number of rows picked up in one calendar year (one row, 0 if none)."""
    year = spec.report_year if year is None else year
    return silver.where(year_range(spec.pickup, year)).agg(F.count(F.lit(1)).alias("rides"))


def _report_rows(sets: DataFrame, rows: list) -> DataFrame:
    """Turn each aggregated row into zero or more (report, label, rides) rows."""
    tagged = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return sets.select(F.explode(tagged).alias("r")).select("r.report", "r.label", "r.rides")


def _row(cond, report: str, label, rides) -> object:
    return F.when(
        cond,
        F.struct(
            F.lit(report).alias("report"),
            label.cast("string").alias("label"),
            rides.cast("long").alias("rides"),
        ),
    )


def yellow_ride_counts(silver: DataFrame, spec: FeedSpec, year: int | None = None) -> DataFrame:
    """Season, pickup weekday and report-year ride counts of a yellow silver table.

    One grouping-sets aggregation (season, weekday, grand total) reads the
    silver rows once; every report row is projected from its output.
    """
    year = spec.report_year if year is None else year
    base = silver.select("season", "pick_up_of_the_week", _in_year(spec, year).alias("in_year"))
    sets = base.groupingSets([["season"], ["pick_up_of_the_week"], []], "season", "pick_up_of_the_week").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("in_year")).alias("year_rides"),
        F.grouping_id().alias("gid"),
    )
    gid = F.col("gid")
    return _report_rows(
        sets,
        [
            _row(gid == 1, "season", F.col("season"), F.col("rides")),
            _row(gid == 2, "weekday", F.col("pick_up_of_the_week"), F.col("rides")),
            _row(gid == 3, "year", F.lit(str(year)), F.col("year_rides")),
        ],
    )


def green_ride_counts(silver: DataFrame, spec: FeedSpec, year: int | None = None) -> DataFrame:
    """Season (with and without non-trip rows), years present and report-year counts."""
    year = spec.report_year if year is None else year
    known = F.col("season").isNotNull()
    base = silver.select(
        "season",
        F.year(spec.pickup).alias("pickup_year"),
        known.alias("known"),
        (known & _in_year(spec, year)).alias("in_year"),
    )
    sets = base.groupingSets([["season"], ["pickup_year"], []], "season", "pickup_year").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("known")).alias("known_rides"),
        F.count_if(F.col("in_year")).alias("year_rides"),
        F.grouping_id().alias("gid"),
    )
    gid = F.col("gid")
    return _report_rows(
        sets,
        [
            _row(gid == 1, "season", F.col("season"), F.col("rides")),
            _row((gid == 1) & F.col("season").isNotNull(), "known_season", F.col("season"), F.col("rides")),
            _row((gid == 2) & (F.col("known_rides") > 0), "year_present", F.col("pickup_year"), F.col("known_rides")),
            _row(gid == 3, "year", F.lit(str(year)), F.col("year_rides")),
        ],
    )


def ride_counts(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's ride-count report."""
    if spec.name == "green":
        return green_ride_counts(silver, spec)
    return yellow_ride_counts(silver, spec)
