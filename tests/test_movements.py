"""Taxis in time and place, on rows made up for these tests."""

import math
import random
from datetime import datetime, timedelta

import pytest

from ridelake.operators.geo import nearest_place
from ridelake.plans import reports


def haversine(lon, lat, lon2, lat2):
    lon, lat, lon2, lat2 = map(math.radians, (lon, lat, lon2, lat2))
    return math.asin(math.sqrt(math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2))


@pytest.mark.parametrize("degrees", [0.01, 5.0])
def test_nearest_place_on_the_globe(spark, degrees):
    rng = random.Random(8)
    places = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(40)] + [(i, 20.0 + i / 1000, 40.0) for i in range(50, 70)]
    # The same place under two ids: the smaller one counts.
    places += [(90, *places[3][1:]), (91, 179.999, 10.0)]
    at = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(150)] + [(20 + rng.random() / 50, 40.001) for _ in range(50)]
    at += [(places[3][1], places[3][2]), (-179.999, 10.0), (33.0, 90.0)]
    missing = [(None, 1.0), (0.0, 5.0), (5.0, 0.0), (math.nan, 5.0), (181.0, 5.0), (5.0, -90.5)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(at + missing)], "trip int, lon double, lat double")
    listed = spark.createDataFrame(places, "id int, lon double, lat double")
    found = {r["trip"]: r["zone"] for r in nearest_place(rows, listed, "lon", "lat", "zone", degrees).collect()}
    assert len(found) == len(at + missing)
    for i, position in enumerate(at):
        assert found[i] == min((round(haversine(*position, *place[1:]), 12), place[0]) for place in places)[1]
    assert {found[i] for i in range(len(at), len(found))} == {None}
    assert nearest_place(rows, listed.limit(0), "lon", "lat", "zone").where("zone IS NOT NULL").count() == 0


def test_equal_takings_share_a_rank(spark):
    day = datetime(2016, 5, 1, 12)
    sums = [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.6,), (9.0, None)]
    rows = [("yellow", day + timedelta(days=n), x) for n, amounts in enumerate(sums) for x in amounts]
    trips = spark.createDataFrame(rows, "feed string, pickup_at timestamp_ntz, total_amount double").coalesce(1)
    found = sorted((r["takings"], r["rank_in_month"]) for r in reports.daily_takings_rank(trips).collect())
    assert found == [(0.6, 2)] * 3 + [(9.0, 1)]
