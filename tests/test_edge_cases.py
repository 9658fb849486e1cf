"""Edge cases of typing, labels, cleaning and joins on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions import add_calendar, to_int, to_timestamp, year_range
from ridelake.operators.filters import in_range
from ridelake.operators.joins import full_lookup
from ridelake.plans.extract import sanitize_names
from ridelake.plans.feeds import GREEN, YELLOW
from ridelake.plans.transform import clean_rules


def test_lenient_int(spark):
    df = spark.createDataFrame([(" 2 ",), ("1.0",), ("-1.7",), ("N",), ("",), ("3000000000",), (None,), ("+7",)], "s string")
    assert [r[0] for r in df.select(to_int(F.col("s"))).collect()] == [2, 1, -1, None, None, None, None, 7]


def test_timestamp_layouts(spark):
    rows = [("2019-02-03 10:00:00",), ("2019-02-03T10:00:00",), ("03/02/2019 10:00",), ("2019-02-30 10:00:00",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(to_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2019, 2, 3, 10), dt.datetime(2019, 2, 3, 10), None, None, None, None]


def test_calendar_labels(spark):
    times = [dt.datetime(2018, 4, 30, 0, 0), dt.datetime(2018, 5, 1, 18, 59, 59), dt.datetime(2018, 9, 30, 19), dt.datetime(2018, 10, 1, 23), None]
    df = spark.createDataFrame([(t, t) for t in times], "p timestamp_ntz, d timestamp_ntz")
    rows = add_calendar(df, "p", "d").collect()
    assert [r.peak_non_peak for r in rows] == ["peak", "peak", "non-peak", "non-peak", "non-peak"]
    assert [r.season for r in rows] == ["Winter", "Summer", "Summer", "Winter", "Winter"]
    assert rows[-1].pick_up_of_the_week is None and rows[-1].hour_of_day is None


def test_year_range_counts_new_year_eve(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 50),), (dt.datetime(2019, 1, 1, 0, 10),)], "p timestamp_ntz")
    assert df.where(year_range("p", 2018)).count() == 1
    assert [r[0] for r in add_calendar(df.withColumn("d", F.col("p")), "p", "d").select("pick_up_of_the_week").collect()] == ["Mon", "Tue"]


def test_passenger_rules_per_feed(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 2, 5, 6, 7, None)], "passenger_count int")
    y = YELLOW.passengers
    g = GREEN.passengers
    keep_y = [r[0] for r in df.where(in_range("passenger_count", y.lo, y.hi, y.closed)).collect()]
    keep_g = [r[0] for r in df.where(in_range("passenger_count", g.lo, g.hi, g.closed)).collect()]
    assert keep_y == [2, 5] and keep_g == [1, 2, 5, 6]


def test_rules_order():
    assert [r.name for r in clean_rules(YELLOW)] == ["passengers", "distance", "required"]
    assert [r.name for r in clean_rules(GREEN)] == ["passengers", "distance", "amount", "required"]


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`trip_type ` int, `a (b)=c` int")
    assert sanitize_names(df).columns == ["trip_type_", "a__b__c"]
    assert sanitize_names(sanitize_names(df)).columns == ["trip_type_", "a__b__c"]


def test_full_lookup_equals_full_outer_join(spark):
    trips = spark.createDataFrame([(1, "1"), (2, "01"), (3, "9"), (4, "abc"), (5, None)], "trip_id int, payment_type string")
    dim = spark.createDataFrame([(1, "card"), (2, "cash")], "_k int, payment_desc string")
    out = full_lookup(
        trips, dim, to_int(F.col("payment_type")), "_k", "payment_type", ["payment_type", "trip_id", "payment_desc"], small=True
    )
    got = [(r.payment_type, r.trip_id, r.payment_desc) for r in out.collect()]
    assert len(got) == 6
    assert sorted(got, key=str) == sorted(
        [("1", 1, "card"), ("01", 2, "card"), ("9", 3, None), ("abc", 4, None), (None, 5, None), ("2", None, "cash")], key=str
    )
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_repeated_rate_key_doubles_trips(spark):
    from ridelake.plans.extract import Lookups
    from ridelake.plans.transform import annotate_stages

    bronze = spark.createDataFrame([(1, 2, "1")], "trip_id int, RateCodeID int, Payment_type string")
    rate = spark.createDataFrame([(2, "a"), (2, "a")], "RateCodeID int, RateCodeDesc string")
    pay = spark.createDataFrame([(1, "card")], "payment_type int, payment_desc string")
    lk = Lookups(pay, rate, ("payment_type", "payment_desc"), ("RateCodeID", "RateCodeDesc"))
    stages = annotate_stages(bronze.withColumns({"Passenger_count": F.lit(1), "Trip_distance": F.lit(2.0), "Total_amount": F.lit(5.0), "Trip_type": F.lit(1)}), lk, GREEN, small_lookups=True)
    assert stages.select("rate_rows", "pay_key", "kept").first() == (2, 1, True)


def test_stage_counts_equal_materialised_joins(spark):
    from ridelake.plans.extract import bronze_lookups
    from ridelake.plans.quality import reconcile, stage_counts
    from ridelake.operators.filters import apply_rules
    from ridelake.plans.transform import annotate_stages, refine

    rows = [
        # trip_id, src_file, VendorID, Passenger_count, Trip_distance, Total_amount, Payment_type, Trip_type, RateCodeID
        (1, "f1", 1, 1, 2.0, 10.0, 1, 1, 5),
        (1, "f1", 1, 1, 2.0, 10.0, 1, 1, 5),
        (2, "f1", 2, 2, 3.0, 12.0, 2, 2, 1),
        (3, "f2", 2, 0, 3.0, 12.0, 2, 2, 1),
        (4, "f2", None, 3, None, 12.0, 1, 1, 99),
        (5, "f2", 1, 4, 5.0, 20.0, None, 1, 7),
    ]
    raw = spark.createDataFrame(
        rows,
        "trip_id bigint, src_file string, VendorID int, Passenger_count int, Trip_distance double, "
        "Total_amount double, Payment_type int, Trip_type int, RateCodeID int",
    ).withColumns(
        {
            "lpep_pickup_datetime": F.lit("2016-05-01 10:00:00").cast("timestamp_ntz"),
            "Lpep_dropoff_datetime": F.lit("2016-05-01 10:20:00").cast("timestamp_ntz"),
        }
    )
    payments = spark.createDataFrame(
        [("1", "Card"), ("2", "Cash"), (" 2", "Cash again"), ("3", "No charge"), ("x", "Bad key")],
        "payment_type string, payment_desc string",
    )
    rates = spark.createDataFrame([("1", "Standard"), ("5", "Agreed"), ("5", "Agreed"), ("", "Blank")], "RateCodeID string, RateCodeDesc string")
    bronze = extract_to_bronze(raw)
    lk = bronze_lookups(payments, rates, GREEN)
    got = {r.stage: r.rows for r in stage_counts(annotate_stages(bronze, lk, GREEN, small_lookups=True), lk, "green").collect()}
    cleaned = apply_rules(bronze, clean_rules(GREEN)).count()
    silver = refine(bronze, lk, GREEN, small_lookups=True)
    kept = apply_rules(bronze, clean_rules(GREEN))
    rated = kept.join(lk.rate, kept.RateCodeID == lk.rate.RateCodeID, "left").count()
    assert got == {"raw": 6, "cleaned": cleaned, "rate_joined": rated, "silver": silver.count()}
    assert (cleaned, rated, silver.count()) == (3, 5, 8)
    per_file = {r.src_file: (r.bronze_rows, r.silver_rows) for r in reconcile(annotate_stages(bronze, lk, GREEN, small_lookups=True), "green").collect()}
    assert per_file == {"f1": (3, 6), "f2": (3, 0)}
    by_file = {r.src_file: r["count"] for r in silver.where(F.col("src_file").isNotNull()).groupBy("src_file").count().collect()}
    assert by_file == {"f1": 6}


def extract_to_bronze(raw):
    from ridelake.plans.extract import to_bronze

    return to_bronze(raw, GREEN)
