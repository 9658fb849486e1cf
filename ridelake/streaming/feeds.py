"""Streaming ingest and running counts over feed files as they arrive.

Each stream keeps its checkpoint and output under one folder of the storage
root, keyed by the stream's name and its source, so a rerun resumes where the
last committed micro-batch ended and a different source never mixes into it.

* Ingest and dedupe append to a Parquet file sink, whose commit log makes
  each micro-batch land exactly once even when a batch is retried.
* Running counts are stateful aggregations in complete mode; every batch
  rewrites the whole (small, per-key) result, so a retried batch writes the
  same table again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridelake.plans.extract import to_bronze
from ridelake.plans.feeds import FeedSpec
from ridelake.sources.catalog import Storage, ensure_namespace

# Bump when a stream's output layout changes, so old checkpoints are not reused.
LAYOUT_VERSION = "2"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_home(storage: Storage, name: str, source: str) -> str:
    """Folder holding one stream's checkpoint and output."""
    digest = hashlib.sha1(f"{LAYOUT_VERSION}|{source}".encode()).hexdigest()[:16]
    return f"{storage.root}/_streams/{name}-{digest}"


def file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Parquet files and folders of part files that match the path ``source``, read as they arrive.

    The schema comes from the files already there (footers only), so it is
    fixed when the stream starts, as a streaming source requires. A batch takes
    all files that have arrived, or ``max_files`` at most.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, home: str) -> None:
    query = writer.option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _has_output(spark: SparkSession, home: str) -> bool:
    """Whether the stream has stored rows; raises if it has committed batches whose output is gone."""
    try:
        spark.read.parquet(f"{home}/output")
        return True
    except AnalysisException:
        if spark.read.text(f"{home}/checkpoint/commits").isEmpty():
            return False
        raise


def ingest(spark: SparkSession, source: str, spec: FeedSpec, storage: Storage, dedupe_key: str | None = None) -> DataFrame:
    """Type arriving feed files into a bronze table; return its contents.

    The table is ``<bronze trips>_stream``, or ``..._stream_distinct`` with
    ``dedupe_key``: then only the first copy of each key is appended. The stream
    remembers every key it has seen, so copies are dropped however far apart
    they arrive; the keys lie in RocksDB on disk, not in executor memory.
    """
    table = f"{spec.bronze_name}_stream" + ("_distinct" if dedupe_key else "")
    home = stream_home(storage, table, source)
    typed = to_bronze(file_stream(spark, source), spec)
    if dedupe_key:
        typed = typed.dropDuplicates([dedupe_key])
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(typed.writeStream.format("parquet").option("path", f"{home}/output").outputMode("append"), home)
    finally:
        spark.conf.set(STATE_STORE, provider)
    if not _has_output(spark, home):
        return to_bronze(spark.read.parquet(source), spec).limit(0)
    ensure_namespace(spark, storage, spec.bronze_ns)
    # The table only names the stream's files; dropping it leaves them in place.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=f"{home}/output", source="parquet")
    return spark.read.table(table)


def running_counts(
    spark: SparkSession,
    source: str,
    name: str,
    prepare,
    keys: list[Column],
    count_name: str,
    storage: Storage,
) -> DataFrame:
    """Running row count per key over arriving files; returns the latest counts.

    ``prepare`` turns the raw stream into the rows to count. The state holds
    one count per key, and each micro-batch overwrites the output with the
    full, updated result.
    """
    home = stream_home(storage, name, source)
    counts = prepare(file_stream(spark, source)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    out = f"{home}/output"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), home)
    if _has_output(spark, home):
        return spark.read.parquet(out)
    return prepare(spark.read.parquet(source)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).limit(0)
