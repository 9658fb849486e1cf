"""SQL text over stored tables and named results."""

import pytest
from pyspark.errors import AnalysisException

from ridelake.plans import jobs
from tests.helpers import data_dir

FOLDER = data_dir("sf0.001")


def test_default_text_selects_paid_clean_trips(spark):
    found = jobs.sql_on_stored_trips(spark, FOLDER)
    bronze = spark.read.table(jobs.YELLOW.bronze_name)
    assert found.dtypes == bronze.dtypes
    rows = [r for r in bronze.collect() if None not in (r["passenger_count"], r["trip_distance"], r["total_amount"])]
    want = [r for r in rows if 1 < r["passenger_count"] < 6 and 1 <= r["trip_distance"] <= 1000 and 0 < r["total_amount"] < 1000]
    assert want and sorted(found.collect(), key=repr) == sorted(want, key=repr)


def test_text_joins_stored_tables_and_named_results(spark):
    vendors = spark.createDataFrame([(1, "one")], "vendor int, name string")
    text = f"select name, count(*) as rows from {jobs.YELLOW.bronze_name} join Vendors on vendor_id = vendor group by name"
    row = jobs.sql_on_stored_trips(spark, FOLDER, text, vendors=vendors).first()
    assert row["rows"] == spark.read.table(jobs.YELLOW.bronze_name).where("vendor_id = 1").count()
    with pytest.raises(AnalysisException):
        jobs.sql_on_stored_trips(spark, FOLDER, "select * from unknown_name")


def test_names_last_for_one_question_only(spark):
    mine = spark.createDataFrame([(5,)], "x int")
    mine.createOrReplaceTempView("kept_view")
    found = jobs.sql_on_stored_trips(spark, FOLDER, "select * from kept_view", kept_view=spark.range(3), other=mine)
    assert found.count() == 3 and spark.table("kept_view").collect() == [(5,)]
    for name in ("other", "clean_yellow_df"):
        with pytest.raises(AnalysisException):
            spark.table(name)
    spark.catalog.dropTempView("kept_view")


def test_stored_tables_stay_as_they_are(spark):
    jobs.extract_yellow(spark, FOLDER)
    files = sorted(spark.read.table(jobs.YELLOW.bronze_name).inputFiles())
    jobs.sql_on_stored_trips(spark, FOLDER).count()
    assert sorted(spark.read.table(jobs.YELLOW.bronze_name).inputFiles()) == files
    # A table made from another folder is not the one asked for.
    other = data_dir("odd")
    found = jobs.sql_on_stored_trips(spark, other, f"select count(*) from {jobs.YELLOW.bronze_name}").first()[0]
    assert found == spark.read.parquet(f"{other}/yellow_trips.parquet").count()
