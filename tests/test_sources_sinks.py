"""Sources and sinks: CSV reading, stored layers, reruns and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridelake.plans import jobs, pipeline
from ridelake.plans.feeds import GREEN, YELLOW
from ridelake.sources.catalog import Storage, read_table, replace_table, write_layer
from ridelake.sources.files import read_csv, read_lookup, read_path
from tests.helpers import data_dir


def _fresh_storage(spark) -> Storage:
    return Storage(tempfile.mkdtemp(prefix="ridelake-store-"))


def test_csv_maps_by_position_and_can_check_headers(spark):
    folder = tempfile.mkdtemp(prefix="ridelake-csv-")
    with open(os.path.join(folder, "part1.csv"), "w") as f:
        f.write("a,b\n1,x\n")
    with open(os.path.join(folder, "part2.csv"), "w") as f:
        f.write("b,a\ny,2\n")
    df = read_csv(spark, folder)
    assert sorted(tuple(r) for r in df.collect()) == [("1", "x"), ("y", "2")]
    with pytest.raises(Exception):
        read_csv(spark, folder, check_headers=True).collect()


def test_lookup_key_becomes_int(spark):
    folder = tempfile.mkdtemp(prefix="ridelake-csv-")
    path = os.path.join(folder, "payment.csv")
    with open(path, "w") as f:
        f.write("payment_type,payment_desc\n1,Card\n 2 ,Cash\nX,Bad\n")
    rows = read_lookup(spark, path, "payment_type").collect()
    assert [r.payment_type for r in rows] == [1, 2, None]
    assert dict(read_lookup(spark, path, "payment_type").dtypes)["payment_type"] == "int"


def test_layer_rewrite_and_replace(spark):
    storage = _fresh_storage(spark)
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    write_layer(spark, storage, "t_layer", {"t": one})
    write_layer(spark, storage, "t_layer", {"t": one})
    assert read_table(spark, "t_layer.t").count() == 1
    replace_table(spark.createDataFrame([(1, "a", 2.0)], "k int, v string, w double"), "t_layer.t", storage)
    assert read_table(spark, "t_layer.t").columns == ["k", "v", "w"]


def test_missing_location_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_path(spark, "/nonexistent/ridelake/table").collect()


@pytest.mark.parametrize("spec", [YELLOW, GREEN], ids=["yellow", "green"])
def test_feed_run_restarts_from_any_stage(spark, spec):
    folder = data_dir("sf0.001")
    storage = _fresh_storage(spark)
    first = sorted(map(tuple, pipeline.run_feed(spark, folder, spec, storage).collect()), key=str)
    silver = read_table(spark, spec.silver_name).collect()
    for stage in pipeline.STAGES:
        again = sorted(map(tuple, pipeline.run_feed(spark, folder, spec, storage, start=stage).collect()), key=str)
        assert again == first
    assert sorted(map(str, read_table(spark, spec.silver_name).collect())) == sorted(map(str, silver))


def test_partitioned_publish_reads_back_by_partition(spark):
    folder = data_dir("sf0.001")
    df = jobs.publish_silver_partitioned(spark, folder)
    total = df.count()
    one = df.where((F.col("pickup_year") == 2018) & (F.col("pickup_month") == 3))
    direct = jobs.FeedInputs(spark, folder).silver(YELLOW).where(
        (F.year("pickup_datetime") == 2018) & (F.month("pickup_datetime") == 3)
    )
    assert one.count() == direct.count()
    assert jobs.publish_silver_partitioned(spark, folder).count() == total


def test_quarantine_splits_all_rows(spark):
    folder = data_dir("sf0.001")
    bad = jobs.quarantine_bad_rows(spark, folder).count()
    passed = read_table(spark, "nycdata_bronze.yellow_cab_trip_checked").where(F.col("status") == "passed").count()
    assert bad + passed == jobs.FeedInputs(spark, folder).bronze(YELLOW).count()
