"""Keeping a silver table up to date as source files land.

The table is partitioned by landed file, and a log beside it lists which files are
in it, when they were written, and which payment codes their trips use. A run
looks only at the names and times of the files that lie in the landing folder,
reads those that are new or have been written again, and replaces their
partitions. Rows for unused payment codes follow from the log, so files loaded
earlier stay unread.

The log is written last. If a run stops before that, the next one loads the same
files again and replaces what the first one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.filters import apply_rules
from ridelake.plans.extract import Lookups, to_bronze
from ridelake.plans.feeds import FeedSpec
from ridelake.plans.transform import clean_rules, payment_key, refine_trips, silver_columns
from ridelake.sources.catalog import Storage, ensure_namespace, read_table, replace_partitions, replace_table

#: The partition column: a digest of the file's name, as names may hold any character.
PART = "landed_file"
#: The partition of rows that belong to no file, those of unused payment codes.
NO_FILE = "none"
LOG_SCHEMA = "delivery int, src_file string, written_at timestamp, payment_codes array<int>"


def table_name(spec: FeedSpec) -> str:
    return f"{spec.silver_name}_by_file"


def log_name(spec: FeedSpec) -> str:
    return f"{table_name(spec)}_log"


def start_table(spark: SparkSession, lookups: Lookups, spec: FeedSpec, storage: Storage, raw: DataFrame) -> None:
    """Create the silver table without files, and its empty log, in place of earlier ones.

    ``raw`` gives the columns of the feed; its rows are not read.
    """
    ensure_namespace(spark, storage, spec.silver_ns)
    empty = refine_trips(to_bronze(raw, spec), lookups, spec).limit(0).withColumn(PART, F.lit(""))
    replace_table(spark.createDataFrame([], LOG_SCHEMA), log_name(spec), storage)
    replace_table(empty, table_name(spec), storage, [PART])


def loaded_files(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """The log's last entry for each file."""
    last = F.max_by(F.struct("written_at", "payment_codes"), "delivery").alias("last")
    return read_table(spark, log_name(spec)).groupBy("src_file").agg(last).select("src_file", "last.*")


def load_new_files(landed: DataFrame, lookups: Lookups, spec: FeedSpec, storage: Storage) -> list[str]:
    """Load those files of ``landed`` that are new or were written since they were loaded; return their names.

    ``landed`` are the raw rows that lie in the landing folder, read from files;
    the rows of one ``src_file`` are one landed file. A file that lands again
    replaces all its rows. Files that have left the folder stay in the table. The
    table then holds the rows that a full run over all loaded files gives.
    """
    spark = landed.sparkSession
    if not spark.catalog.tableExists(log_name(spec)):
        start_table(spark, lookups, spec, storage, landed)
    known = loaded_files(spark, spec)
    listed = landed.groupBy("src_file").agg(F.max("_metadata.file_modification_time").alias("written_at"))
    new = listed.join(known, ["src_file", "written_at"], "left_anti")
    # One row for each new file, as in a listing of the folder.
    written = {r["src_file"]: r["written_at"] for r in new.collect()}
    if not written:
        return []

    bronze = to_bronze(landed.where(F.col("src_file").isin(list(written))), spec)
    key, description = lookups.payment_cols
    payments = lookups.payment.select(F.col(key).alias("code"), F.col(description).alias(spec.payment_desc))
    # NULL stands for trips without a listed code; collecting leaves it out, but the file has a row.
    kept = apply_rules(bronze, clean_rules(spec)).select("src_file", payment_key(spec).alias("code"))
    listed_codes = payments.select("code", F.col("code").alias("used")).distinct()
    used = kept.join(listed_codes, "code", "left").groupBy("src_file").agg(F.collect_set("used").alias("codes"))
    codes = {r["src_file"]: r["codes"] for r in used.collect()}

    earlier = known.where(~F.col("src_file").isin(list(written))).select(F.explode("payment_codes").alias("code"))
    now = spark.createDataFrame([(code,) for code in sorted({c for some in codes.values() for c in some})], "code int")
    unused = payments.join(earlier.unionByName(now).distinct(), "code", "left_anti")
    unused = unused.withColumn(spec.payment_key, F.col("code").cast("string")).drop("code")
    trips = refine_trips(bronze, lookups, spec).withColumn(PART, F.md5("src_file"))
    rows = trips.unionByName(unused.withColumn(PART, F.lit(NO_FILE)), allowMissingColumns=True)

    emptied = [name for name in written if name not in codes]
    parts = [r[0] for r in spark.createDataFrame([(n,) for n in emptied], "name string").select(F.md5("name")).collect()]
    if unused.isEmpty():
        parts.append(NO_FILE)
    replace_partitions(rows.hint("rebalance", PART), table_name(spec), storage, PART, parts)

    delivery = read_table(spark, log_name(spec)).agg(F.coalesce(F.max("delivery"), F.lit(0))).first()[0] + 1
    entries = [(delivery, name, at, codes.get(name, [])) for name, at in written.items()]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.insertInto(log_name(spec))
    return sorted(written)


def silver_rows(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """The table's rows, with the columns of the silver table."""
    return read_table(spark, table_name(spec)).select(*silver_columns(spec.bronze_columns, spec))
