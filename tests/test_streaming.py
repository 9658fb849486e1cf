"""Streams resume from their checkpoint: files arriving later are added once."""

import glob
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException

from ridelake.plans import jobs
from ridelake.plans.extract import to_bronze
from ridelake.plans.feeds import YELLOW
from ridelake.sources.catalog import Storage
from ridelake.streaming import feeds as streams
from pyspark.sql import functions as F
from tests.helpers import data_dir


def _split_feed(spark, folder):
    """Land yellow_trips as two Parquet files, the second one arriving later."""
    landing = tempfile.mkdtemp(prefix="ridelake-landing-")
    raw = spark.read.parquet(f"{folder}/yellow_trips.parquet")
    early = raw.where(F.col("src_file") < "tripdata/yellow/yellow_tripdata_2017")
    late = raw.where(F.col("src_file") >= "tripdata/yellow/yellow_tripdata_2017")
    staging = tempfile.mkdtemp(prefix="ridelake-staging-")
    early.coalesce(1).write.parquet(f"{staging}/early")
    late.coalesce(1).write.parquet(f"{staging}/late")
    return raw, landing, staging


def _arrive(staging, part, landing, name):
    src = glob.glob(f"{staging}/{part}/*.parquet")[0]
    shutil.copy(src, f"{landing}/{name}")


def test_ingest_and_dedupe_resume_without_loss_or_repeats(spark):
    raw, landing, staging = _split_feed(spark, data_dir("sf0.001"))
    storage = Storage(tempfile.mkdtemp(prefix="ridelake-store-"))
    _arrive(staging, "early", landing, "yellow_trips-1.parquet")
    first = streams.ingest(spark, f"{landing}/yellow_trips-*.parquet", YELLOW, storage).count()
    _arrive(staging, "late", landing, "yellow_trips-2.parquet")
    final = streams.ingest(spark, f"{landing}/yellow_trips-*.parquet", YELLOW, storage)
    assert first < final.count() == raw.count()
    deduped = streams.ingest(spark, f"{landing}/yellow_trips-*.parquet", YELLOW, storage, dedupe_key="trip_id")
    assert deduped.count() == raw.select("trip_id").distinct().count()
    again = streams.ingest(spark, f"{landing}/yellow_trips-*.parquet", YELLOW, storage)
    assert again.count() == raw.count()
    assert_same(spark.read.table(f"{YELLOW.bronze_name}_stream"), to_bronze(raw, YELLOW))
    shutil.move(glob.glob(f"{storage.root}/_streams/*_stream-*/output")[0], f"{storage.root}/lost")
    with pytest.raises(AnalysisException):
        streams.ingest(spark, f"{landing}/yellow_trips-*.parquet", YELLOW, storage)


def test_a_feed_may_be_a_folder_of_part_files(spark):
    landing = tempfile.mkdtemp(prefix="ridelake-landing-")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")
    raw.repartition(3).write.parquet(f"{landing}/yellow_trips.parquet")
    assert_same(jobs.stream_ingest_yellow(spark, landing), to_bronze(raw, YELLOW))
    assert_same(jobs.stream_dedupe_trips(spark, landing), to_bronze(raw, YELLOW).dropDuplicates(["trip_id"]))


def assert_same(got, want):
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_running_counts_resume(spark):
    raw, landing, staging = _split_feed(spark, data_dir("sf0.001"))
    storage = Storage(tempfile.mkdtemp(prefix="ridelake-store-"))

    def prepare(df):
        return df.select(F.col("vendor_id"))

    _arrive(staging, "early", landing, "yellow_trips-1.parquet")
    streams.running_counts(spark, f"{landing}/yellow_trips-*.parquet", "vendors", prepare, [F.col("vendor_id")], "rides", storage)
    _arrive(staging, "late", landing, "yellow_trips-2.parquet")
    got = streams.running_counts(spark, f"{landing}/yellow_trips-*.parquet", "vendors", prepare, [F.col("vendor_id")], "rides", storage)
    want = {r["vendor_id"]: r["count"] for r in raw.groupBy("vendor_id").count().collect()}
    assert {r["vendor_id"]: r["rides"] for r in got.collect()} == want
