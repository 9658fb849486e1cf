"""Stored summaries, recovered trips, fastest routes and shifts in demand."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators.changes import level_changes
from ridelake.operators.graph import cheapest_routes
from ridelake.plans import jobs, summaries
from ridelake.plans.feeds import YELLOW
from ridelake.plans.statements import assemble
from tests.helpers import data_dir, duck_rows


def test_mart_adds_up_to_the_monthly_report(spark):
    folder = data_dir("odd")
    mart = jobs.publish_trip_mart(spark, folder)
    assert mart.agg(F.sum("trips")).first()[0] == jobs.trips_all_feeds(spark, folder).count()
    months = mart.where("pickup_date IS NOT NULL").groupBy("feed", F.date_format("pickup_date", "yyyy-MM").alias("month"))
    got = {r[:2]: r[2:] for r in months.agg(*(F.sum(name) for name in ("trips", "fare", "tips", "takings"))).collect()}
    want = {r[:2]: r[2:] for r in jobs.revenue_by_month(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key]) for key in want)
    # A rerun stores the same table, to the last bit.
    before = sorted(map(str, mart.collect()))
    assert sorted(map(str, jobs.publish_trip_mart(spark, folder).collect())) == before


def test_recovered_trips_are_added_once(spark):
    folder = data_dir("sf0.001")
    kept = jobs.transform_yellow(spark, folder).count()
    recovered = jobs.recover_old_yellow_trips(spark, folder).count()
    assert recovered and spark.read.table(YELLOW.silver_name).count() == kept + recovered
    jobs.recover_old_yellow_trips(spark, folder)
    assert spark.read.table(YELLOW.silver_name).count() == kept + recovered


def test_small_groups_are_published_together_or_not_at_all(spark):
    def hour(month, day, hour, zone, trips):
        return f"2016-{month:02}-{day:02} {hour:02}:00:00", zone, 7, "Queens", "Bronx", trips, trips, 2 * trips

    rows = [hour(1, 1, 3, 1, 10), hour(1, 1, 3, 2, 9), hour(1, 1, 4, 1, 1), hour(1, 2, 0, 1, 9), hour(1, 3, 0, 1, 1), hour(2, 1, 0, 1, 9)]
    schema = "period_start string, pu_zone int, do_zone int, pu_borough string, do_borough string, trips long, priced long, total long"
    flows = spark.createDataFrame(rows, schema).withColumn("period_start", F.col("period_start").cast("timestamp_ntz"))
    flows = flows.withColumn("total", F.col("total").cast("decimal(38,8)"))
    got = sorted((r["level"], str(r["period_start"])[:13], r["from_place"], r["trips"], r["avg_total"]) for r in summaries.public_groups(flows).collect())
    # The nine trips of February stay withheld.
    assert got == [(1, "2016-01-01 03", "1", 10, 2.0), (2, "2016-01-01 00", "Queens", 10, 2.0), (3, "2016-01-01 00", "Queens", 10, 2.0)]


def test_routes_are_the_cheapest(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(25), rng.randrange(25), rng.randrange(1, 60)) for _ in range(70)] + [(30, 31, 5), (31, 31, 1)]
    cost = np.full((32, 32), np.inf)
    for src, dst, price in edges:
        cost[src, dst] = min(cost[src, dst], price)
    for via in range(32):
        cost = np.minimum(cost, cost[:, via, None] + cost[None, via])
    want = {(s, d): cost[s, d] for s, d in itertools.permutations(range(32), 2) if cost[s, d] < np.inf}
    found = cheapest_routes(spark.createDataFrame(edges, "src int, dst int, cost long"))
    assert {(r["src"], r["dst"]): r["cost"] for r in found.collect()} == want
    assert cheapest_routes(spark.createDataFrame([], "src int, dst int, cost long")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fastest_routes_match_all_chains_of_medians(spark, scale):
    folder = data_dir(scale)
    legs = assemble(
        "-- uses: bronze_yellow, bronze_green, moving_trips, zone_lookup, known_zones\n"
        "SELECT pu_zone, do_zone, median(date_diff('second', pickup, dropoff)) FROM moving_trips WHERE pu_zone <> do_zone AND feed = 'yellow'"
        " AND pu_zone IN (FROM known_zones) AND do_zone IN (FROM known_zones) GROUP BY ALL"
    )
    direct = {(src, dst): seconds for src, dst, seconds in duck_rows(folder, legs)[1]}
    # Whole numbers: twice the seconds, and one in a thousand for each leg.
    cost = np.full((300, 300), 1 << 50)
    for pair, seconds in direct.items():
        cost[pair] = int(2 * seconds) * 1000 + 1
    for via in range(300):
        cost = np.minimum(cost, cost[:, via, None] + cost[None, via])
    want = {(s, d): (c // 1000 / 2, c % 1000, direct.get((s, d))) for (s, d), c in np.ndenumerate(cost) if s != d and c < 1 << 50}
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.fastest_zone_routes(spark, folder).collect()}
    assert want and got == want


def test_levels_are_those_of_the_best_division():
    rng = np.random.default_rng(5)

    def total(values, cuts):
        return sum(np.abs(part - np.median(part)).sum() for part in np.split(values, cuts)) + 2 * len(cuts)

    for _ in range(60):
        size = int(rng.integers(1, 15))
        values = rng.integers(0, 4, size) + np.where(np.arange(size) < rng.integers(0, 15), 0.0, 3.0)
        divisions = [
            list(cuts)
            for number in range(size // 3 + 1)
            for cuts in itertools.combinations(range(1, size), number)
            if min(np.diff([0, *cuts, size])) >= 3 or not cuts
        ]
        assert level_changes(values, 3, 2.0) == min(divisions, key=lambda cuts: (round(total(values, cuts), 5), len(cuts), cuts))
