"""Building-block reports and helpers used on their own DataFrames."""

from pyspark.sql import functions as F

from ridelake.plans import aggregate, jobs
from ridelake.plans.feeds import GREEN, YELLOW
from ridelake.plans.pipeline import FeedInputs
from ridelake.sources import read_csv, sql
from tests.helpers import data_dir


def test_standalone_counts_agree_with_feed_report(spark):
    inputs = FeedInputs(spark, data_dir("sf0.001"))
    silver = inputs.silver(GREEN)
    report = {(r.report, r.label): r.rides for r in aggregate.ride_counts(silver, GREEN).collect()}
    years = {r.year for r in aggregate.years_present(silver, GREEN).collect()}
    assert {str(y) if y is not None else None for y in years} == {lbl for (rep, lbl) in report if rep == "year_present"}
    known = {r.season: r["count"] for r in aggregate.rides_by_season(silver, known=True).collect()}
    assert known == {lbl: n for (rep, lbl), n in report.items() if rep == "known_season"}
    assert aggregate.rides_in_year(silver, GREEN).first().rides == report[("year", "2016")]
    ysilver = inputs.silver(YELLOW)
    yreport = {(r.report, r.label): r.rides for r in aggregate.ride_counts(ysilver, YELLOW).collect()}
    weekday = {r.pick_up_of_the_week: r["count"] for r in aggregate.rides_by_weekday(ysilver).collect()}
    assert weekday == {lbl: n for (rep, lbl), n in yreport.items() if rep == "weekday"}


def test_view_keeps_the_plan_it_was_given(spark):
    df = spark.range(10).withColumnRenamed("id", "amount")
    view = sql(spark, "SELECT * FROM trips", trips=df)
    df = df.where(F.col("amount") > 5)
    assert view.count() == 10 and sql(spark, "SELECT count(*) AS n FROM trips").first().n == 10


def test_csv_inference_types_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,t\n1,1.5,2019-01-01 10:00:00\n2,2.5,2019-01-02 11:00:00\n")
    df = read_csv(spark, str(tmp_path), infer=True)
    types = dict(df.dtypes)
    assert types["n"] == "int" and types["x"] == "double" and types["t"].startswith("timestamp")
    assert dict(read_csv(spark, str(tmp_path)).dtypes) == {"n": "string", "x": "string", "t": "string"}


def test_summary_stats_quartiles_within_one_percent(spark):
    folder = data_dir("sf0.01")
    approx = {(r.feed, r.column_name): r for r in jobs.summary_stats(spark, folder).collect()}
    inputs = FeedInputs(spark, folder)
    for spec, cols in ((YELLOW, {"total_amount": "total_amount", "trip_distance": "trip_distance", "passenger_count": "passenger_count"}),
                       (GREEN, {"total_amount": "Total_amount", "trip_distance": "Trip_distance", "passenger_count": "Passenger_count"})):
        bronze = inputs.bronze(spec)
        for name, col in cols.items():
            values = sorted(r[0] for r in bronze.where(F.col(col).isNotNull()).select(F.col(col).cast("double")).collect())
            n = len(values)
            row = approx[(spec.name, name)]
            assert row.n == n and row["min"] == values[0] and row["max"] == values[-1]
            for q, v in ((0.25, row.p25), (0.75, row.p75)):
                lo = sum(1 for x in values if x < v)
                hi = sum(1 for x in values if x <= v)
                assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n
