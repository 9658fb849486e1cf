"""The silver table kept by file equals a full run over all files landed so far."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.plans import incremental, jobs
from ridelake.plans.feeds import YELLOW
from ridelake.plans.pipeline import FeedInputs
from ridelake.sources.catalog import Storage
from tests.helpers import data_dir


@pytest.fixture()
def landing(spark):
    """A landing folder with lookups and no trips yet, and the raw trips by month of file."""
    folder = tempfile.mkdtemp(prefix="ridelake-landing-")
    source = data_dir("sf0.001")
    for name in ("payment_types", "rate_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    raw = spark.read.parquet(f"{source}/yellow_trips.parquet")
    spark.sql(f"DROP TABLE IF EXISTS {incremental.table_name(YELLOW)}")
    spark.sql(f"DROP TABLE IF EXISTS {incremental.log_name(YELLOW)}")
    return folder, raw


def land(rows, folder, name):
    staging = tempfile.mkdtemp(prefix="ridelake-staging-")
    rows.coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(f"{folder}/yellow_trips.parquet", exist_ok=True)
    shutil.copy(glob.glob(f"{staging}/*.parquet")[0], f"{folder}/yellow_trips.parquet/{name}.parquet")


def rows_of(df):
    return sorted(map(str, df.collect()))


def check(spark, folder):
    got = jobs.load_new_yellow_files(spark, folder)
    want = FeedInputs(spark, folder).silver(YELLOW)
    assert got.columns == want.columns and rows_of(got) == rows_of(want)
    return got


def test_any_order_of_deliveries_gives_the_full_result(spark, landing):
    folder, raw = landing
    year = F.substring(F.regexp_extract("src_file", "_tripdata_([0-9-]+)", 1), 1, 4)
    for number, years in enumerate((["2017"], ["2019", "2015"], ["2016", "2018"])):
        land(raw.where(year.isin(years)), folder, f"part-{number}")
        check(spark, folder)
    log = spark.read.table(incremental.log_name(YELLOW))
    assert log.count() == raw.select("src_file").distinct().count()


def test_files_land_again_with_fewer_rows_or_none(spark, landing):
    folder, raw = landing
    files = [r[0] for r in raw.groupBy("src_file").count().orderBy(F.desc("count"), "src_file").limit(3).collect()]
    for number, name in enumerate(files):
        land(raw.where(F.col("src_file") == name), folder, f"part-{number}")
    full = check(spark, folder).count()
    land(raw.where(F.col("src_file") == files[0]).limit(2), folder, "part-0")
    fewer = check(spark, folder).count()
    # No row of this delivery passes the cleaning.
    land(raw.where(F.col("src_file") == files[1]).limit(4).withColumn("passenger_count", F.lit("0")), folder, "part-1")
    assert full > fewer > check(spark, folder).count()


def test_nothing_new_changes_nothing_and_a_stopped_run_is_repeated(spark, landing, monkeypatch):
    folder, raw = landing
    land(raw, folder, "part-0")
    inputs, storage = FeedInputs(spark, folder), Storage.of(spark)
    load = lambda: incremental.load_new_files(inputs.raw_feed(YELLOW), inputs.lookups(YELLOW), YELLOW, storage)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The table's partitions are written, the log is not.
        replace = incremental.replace_partitions
        patch.setattr(incremental, "replace_partitions", lambda *args: (replace(*args), stop()))
        with pytest.raises(RuntimeError):
            load()
    assert len(load()) == raw.select("src_file").distinct().count()
    check(spark, folder)
    table = f"{storage.location(incremental.table_name(YELLOW))}"
    before = {path: os.stat(os.path.join(path, name)).st_mtime_ns for path, _, names in os.walk(table.removeprefix("file:")) for name in names}
    assert load() == []
    after = {path: os.stat(os.path.join(path, name)).st_mtime_ns for path, _, names in os.walk(table.removeprefix("file:")) for name in names}
    assert before and before == after
