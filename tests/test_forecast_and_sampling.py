"""Forecasts use all history and keep unknown boroughs; samples do not depend on file splits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators.models import seasonal_median_forecast
from ridelake.plans import jobs
from ridelake.plans.feeds import YELLOW
from ridelake.plans.pipeline import FeedInputs
from tests.helpers import data_dir


def test_median_weighs_months_and_keeps_null_keys(spark):
    monday = dt.datetime(2019, 7, 1, 8)
    weeks = [(monday - dt.timedelta(weeks=w), n, weight) for w, n, weight in ((20, 5, 100), (19, 5, 100), (4, 0, 1), (3, 0, 1), (2, 0, 1))]
    rows = [(zone, h, n, weight) for h, n, weight in weeks for zone in (None, "A")] + [(None, monday, 7, 100), ("B", monday, 1, 100)]
    counts = spark.createDataFrame(rows, "borough string, hour_start timestamp_ntz, n long, weight long")
    got = seasonal_median_forecast(counts, ["borough"], F.col("hour_start") < F.lit(monday), "weight")
    assert {(r["borough"], r["predicted"], r["n"]) for r in got.collect()} == {(None, 5.0, 7), ("B", 0.0, 1)}


def test_forecast_counts_trips_without_a_borough(spark, tmp_path):
    folder = data_dir("sf0.001")
    trips = spark.read.parquet(f"{folder}/yellow_trips.parquet")
    trips.withColumn("pickup_location_id", F.lit("")).write.parquet(f"{tmp_path}/yellow_trips.parquet")
    for name in ("taxi_zones", "rate_codes", "payment_types"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.demand_forecast(spark, str(tmp_path))
    month = F.date_trunc("month", "hour_start")
    assert {r[0] for r in got.select("borough").distinct().collect()} == {None}
    start = got.select(F.min(month)).first()[0]
    silver = FeedInputs(spark, str(tmp_path)).silver_trips(YELLOW)
    want = silver.where(F.date_trunc("month", "pickup_datetime") == F.lit(start)).count()
    assert got.agg(F.sum("actual")).first()[0] == want > 0


def test_sample_is_the_same_for_other_file_splits(spark):
    setting, folder = "spark.sql.files.maxPartitionBytes", data_dir("sf0.01")
    before = spark.conf.get(setting)
    samples = []
    try:
        for size in ("128m", "200k"):
            spark.conf.set(setting, size)
            samples.append(sorted(map(str, jobs.stratified_sample(spark, folder).collect())))
    finally:
        spark.conf.set(setting, before)
    assert samples[0] == samples[1] and samples[0]
    assert samples[0] != sorted(map(str, jobs.stratified_sample(spark, folder, seed=1).collect()))


def test_standalone_reports_agree_with_the_layers(spark):
    folder = data_dir("sf0.001")
    for feed, report in (("yellow", jobs.aggregate_yellow), ("green", jobs.aggregate_green)):
        want = {r["label"]: r["rides"] for r in report(spark, folder).where("report = 'season'").collect()}
        assert {r["season"]: r["rides"] for r in jobs.rides_by_season(spark, folder, feed).collect()} == want
    years = jobs.aggregate_green(spark, folder).where("report = 'year_present'").select(F.col("label").cast("int"))
    assert sorted(map(str, jobs.years_present(spark, folder).collect())) == sorted(f"Row(year={r[0]})" for r in years.collect())
    assert jobs.extract_zones(spark, folder).count() == jobs.extract_zones(spark, folder).count() == 265


def test_silver_for_hire_trips_are_clean(spark):
    folder = data_dir("sf0.01")
    zones = {int(r["LocationID"]) for r in spark.read.parquet(f"{folder}/taxi_zones.parquet").where("Borough != 'Unknown'").collect()}
    bronze = FeedInputs(spark, folder).fhv_bronze().collect()
    want = [r for r in bronze if r["dropOff_datetime"] and r["pickup_datetime"] and r["dropOff_datetime"] > r["pickup_datetime"]]
    want = sorted(r["trip_id"] for r in want if r["PUlocationID"] in zones and r["DOlocationID"] in zones)
    got = jobs.fhv_silver(spark, folder).collect()
    assert sorted(r["trip_id"] for r in got) == want and want
    assert all(b == b.strip().upper() != "" for b in (r["dispatching_base_num"] for r in got) if b is not None)
    assert list(got[0].asDict()) == [
        "trip_id", "src_file", "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID",
        "SR_Flag", "Affiliated_base_number", "pick_up_of_the_week", "drop_off_day_of_the_week", "hour_of_day", "peak_non_peak",
        "month_of_year", "season",
    ]


@pytest.mark.parametrize("feed", ["purple"])
def test_unknown_feeds_are_refused(spark, feed):
    with pytest.raises(KeyError):
        jobs.rides_by_season(spark, data_dir("sf0.001"), feed)


def test_exact_quartiles_with_ties_and_missing_values(spark):
    from ridelake.plans.quality import exact_quartiles

    values = [5.0] * 700 + [float(i) for i in range(1000)] + [None] * 50
    df = spark.createDataFrame([(v, None) for v in values], "a double, b double")
    got = {r["column_name"]: (r["p25"], r["p75"]) for r in exact_quartiles(df, {"a": "a", "b": "b"}, "f").collect()}
    known = sorted(v for v in values if v is not None)
    assert got == {"a": (known[len(known) // 4 - 1], known[len(known) * 3 // 4 - 1]), "b": (None, None)}


def test_storage_on_one_machine_is_refused_on_a_cluster():
    from ridelake.sources.catalog import check_shared

    check_shared("local[4]", "file:/home/me/spark-warehouse")
    check_shared("yarn", "hdfs://data/spark-warehouse")
    with pytest.raises(ValueError, match="ridelake.storage.root"):
        check_shared("yarn", "file:/home/me/spark-warehouse")


def test_blank_bases_are_missing(spark, tmp_path):
    source = data_dir("sf0.01")
    trips = spark.read.parquet(f"{source}/fhv_trips.parquet").withColumn("dispatching_base_num", F.lit("  "))
    trips.write.parquet(f"{tmp_path}/fhv_trips.parquet")
    spark.read.parquet(f"{source}/taxi_zones.parquet").write.parquet(f"{tmp_path}/taxi_zones.parquet")
    assert {r[0] for r in jobs.fhv_silver(spark, str(tmp_path)).select("dispatching_base_num").collect()} == {None}


def test_files_of_one_name_draw_their_own_samples(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("payment_types", "rate_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.parquet(f"{source}/yellow_trips.parquet").coalesce(1)
    rows.write.parquet(f"{tmp_path}/first")
    file = next((tmp_path / "first").glob("*.parquet"))
    for part in ("a", "b"):
        folder = tmp_path / "yellow_trips.parquet" / f"part={part}"
        folder.mkdir(parents=True)
        (folder / "0.parquet").write_bytes(file.read_bytes())
    sample = jobs.stratified_sample(spark, str(tmp_path), fraction=0.3)
    times = [r["count"] for r in sample.groupBy("trip_id").count().collect()]
    # Copies drawn together would all come in pairs.
    assert 1 in times
