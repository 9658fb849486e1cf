"""Jobs whose result is approximate or learned, checked against brute force."""

import math

import numpy as np

from pyspark.sql import functions as F

from ridelake.plans import jobs
from ridelake.plans.statements import assemble
from tests.helpers import data_dir, duck_rows

SILVER_YELLOW = "-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow\n"
FOLDER = "sf0.01"


def test_approx_distinct_bases_within_bounds(spark):
    folder = data_dir(FOLDER)
    got = {r["month"]: r["bases"] for r in jobs.approx_distinct_bases(spark, folder).collect()}
    sql = assemble("-- uses: bronze_fhv\nSELECT strftime(pickup_datetime, '%Y-%m'), count(DISTINCT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g'))) FROM bronze_fhv WHERE pickup_datetime IS NOT NULL GROUP BY 1")
    _, rows = duck_rows(folder, sql)
    assert set(got) == {m for m, _ in rows}
    for month, exact in rows:
        assert got[month] == exact if exact < 100 else abs(got[month] - exact) <= 0.05 * exact


def test_approx_daily_distinct_trips(spark):
    folder = data_dir(FOLDER)
    got = {r["pickup_date"]: (r["records"], r["rows"]) for r in jobs.approx_daily_distinct_trips(spark, folder).collect()}
    sql = assemble("-- uses: bronze_yellow\nSELECT CAST(pickup_datetime AS DATE), count(DISTINCT trip_id), count(*) FROM bronze_yellow WHERE pickup_datetime IS NOT NULL GROUP BY 1")
    _, rows = duck_rows(folder, sql)
    assert len(got) == len(rows)
    for d, exact, n in rows:
        est, rows_n = got[d]
        assert rows_n == n
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_heavy_hitter_zones(spark):
    folder = data_dir(FOLDER)
    got = {r["location_id"]: r["rides"] for r in jobs.heavy_hitter_zones(spark, folder).collect()}
    sql = "SELECT TRY_CAST(NULLIF(regexp_extract(pickup_location_id, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER) z, count(*) c, sum(count(*)) OVER () n FROM yellow_trips GROUP BY 1"
    _, rows = duck_rows(folder, sql)
    for z, c, n in rows:
        if z is None:
            continue
        if c >= 0.01 * n:
            assert z in got and abs(got[z] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert z not in got


def test_approx_fare_quantiles_rank_error(spark):
    folder = data_dir(FOLDER)
    got = {(r["feed"], r["month"]): r for r in jobs.approx_fare_quantiles(spark, folder).collect()}
    sql = assemble(
        "-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all\n"
        "SELECT feed, strftime(pickup_at, '%Y-%m'), list(total_amount ORDER BY total_amount) FROM trips_all WHERE total_amount IS NOT NULL AND pickup_at IS NOT NULL GROUP BY 1, 2"
    )
    _, rows = duck_rows(folder, sql)
    assert len(got) == len(rows)
    for feed, month, values in rows:
        r = got[(feed, month)]
        n = len(values)
        assert r["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stratified_sample_size_and_repeatability(spark):
    folder = data_dir(FOLDER)
    a = jobs.stratified_sample(spark, folder)
    b = jobs.stratified_sample(spark, folder)
    rows_a, rows_b = a.collect(), b.collect()
    assert sorted(map(tuple, rows_a), key=str) == sorted(map(tuple, rows_b), key=str)
    sizes = {r["season"]: r["count"] for r in jobs.FeedInputs(spark, folder).silver_trips(jobs.YELLOW).groupBy("season").count().collect()}
    kept = {}
    for r in rows_a:
        kept[r["season"]] = kept.get(r["season"], 0) + 1
    for season, n in sizes.items():
        k = kept.get(season, 0)
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 1


def test_zone_flow_rank_matches_power_iteration(spark):
    folder = data_dir("sf0.001")
    got = {r["location_id"]: r["rank"] for r in jobs.zone_flow_rank(spark, folder).collect()}
    sql = assemble(SILVER_YELLOW.replace("silver_yellow\n", "silver_yellow, yellow_zone_trips\n") + "SELECT pu_zone, do_zone, count(*) FROM yellow_zone_trips WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL GROUP BY 1, 2")
    _, edges = duck_rows(folder, sql)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        m[idx[a], idx[b]] += c
    w = m.sum(1)
    n = len(nodes)
    r = np.full(n, 1 / n)
    while True:
        nr = 0.15 / n + 0.85 * ((r[w > 0] / w[w > 0]) @ m[w > 0] + r[w == 0].sum() / n)
        done = np.abs(nr - r).max() <= 1e-10
        r = nr
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_fare_model_halves_rmse(spark):
    folder = data_dir(FOLDER)
    scored = jobs.fare_model(spark, folder).toPandas()
    sql = assemble(SILVER_YELLOW + """SELECT avg(total_amount) FROM silver_yellow WHERE trip_id IS NOT NULL AND total_amount > 0 AND total_amount < 1000
      AND trip_distance IS NOT NULL AND pickup_datetime < TIMESTAMP '2019-01-01' AND dropoff_datetime IS NOT NULL
      AND (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) BETWEEN 0 AND 21600000000""")
    mean = duck_rows(folder, sql)[1][0][0]
    rmse = np.sqrt(((scored.actual - scored.predicted) ** 2).mean())
    base = np.sqrt(((scored.actual - mean) ** 2).mean())
    assert len(scored) > 0 and rmse <= 0.5 * base


def test_tip_model_auc(spark):
    scored = jobs.tip_model(spark, data_dir(FOLDER)).toPandas()
    pos = scored[scored.tipped].probability.to_numpy()
    neg = scored[~scored.tipped].probability.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert scored.probability.between(0, 1).all()
    assert auc >= 0.8


def test_demand_forecast_beats_last_week(spark):
    folder = data_dir(FOLDER)
    got = jobs.demand_forecast(spark, folder).toPandas()
    sql = assemble(
        SILVER_YELLOW.replace("silver_yellow\n", "silver_yellow, yellow_zone_trips, zone_lookup\n")
        + "SELECT z.Borough, date_trunc('hour', t.pickup_datetime) h, count(*) FROM yellow_zone_trips t LEFT JOIN zone_lookup z ON t.pu_zone = z.LocationID WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2"
    )
    _, rows = duck_rows(folder, sql)
    counts = {(b, h): c for b, h, c in rows}
    import datetime as dt

    naive = np.array([counts.get((b, h - dt.timedelta(days=7)), 0) for b, h in zip(got.borough, got.hour_start)])
    actual = np.array([counts.get((b, h), 0) for b, h in zip(got.borough, got.hour_start)])
    assert (got.actual.to_numpy() == actual).all()
    assert np.abs(got.predicted - got.actual).mean() <= np.abs(naive - actual).mean()


def test_training_rows_of_one_file_are_spread_over_tasks(spark):
    from ridelake.operators.models import spread

    rows = spark.range(0, 1000, numPartitions=1)
    sizes = [r["count"] for r in spread(rows, 10).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 20
    assert spread(rows, 1000) is rows
