"""Publishing layered tables (bronze, silver) into the Spark catalog.

Each table is stored at an explicit location under a storage root and
registered under a qualified name. Writing to an explicit location lets a run
replace a table even when an earlier session left files behind, so every
stage can be rerun on an empty or a full catalog with the same outcome.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from urllib.request import url2pathname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORAGE_ROOT_CONF = "ridelake.storage.root"


@dataclass(frozen=True)
class Storage:
    """Where published tables live.

    By default the root is the session's ``ridelake.storage.root`` setting,
    else ``spark.sql.warehouse.dir`` - a shared file system location on a
    cluster.
    """

    root: str

    @classmethod
    def of(cls, spark: SparkSession) -> "Storage":
        root = spark.conf.get(STORAGE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        check_shared(spark.sparkContext.master, root, spark)
        return cls(root.rstrip("/"))

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/{namespace}.db"

    def location(self, qualified_name: str) -> str:
        namespace, table = qualified_name.split(".", 1)
        return f"{self.namespace_path(namespace)}/{table}"


def check_shared(master: str, root: str, spark: SparkSession | None = None) -> None:
    """Refuse Spark's default warehouse on a cluster, unless the executors of ``spark`` find the driver's files there.

    It is a folder of the machine that the driver runs on, which may or may not be shared.
    """
    scheme = root.partition(":/")[0] if ":/" in root else "file"
    if master.split("[")[0] == "local" or scheme != "file" or not root.rstrip("/").endswith("/spark-warehouse"):
        return
    if spark is None or not seen_by_executors(spark, url2pathname(root.removeprefix("file:"))):
        raise ValueError(f"{root} is local to one machine; set {STORAGE_ROOT_CONF} to storage that all executors share")


def seen_by_executors(spark: SparkSession, folder: str) -> bool:
    """Whether tasks on all cores find a file that the driver puts into ``folder`` for a moment."""
    os.makedirs(folder, exist_ok=True)
    mark = os.path.join(folder, f"_shared-{uuid.uuid4().hex}")
    open(mark, "x").close()
    try:
        cores = spark.sparkContext.defaultParallelism
        return all(spark.sparkContext.range(cores, numSlices=cores).map(lambda _: os.path.exists(mark)).collect())
    finally:
        os.remove(mark)


def ensure_namespace(spark: SparkSession, storage: Storage, namespace: str) -> None:
    """Create a layer's namespace if it does not exist yet."""
    path = storage.namespace_path(namespace)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{path}'")


def write_table(
    df: DataFrame,
    qualified_name: str,
    storage: Storage,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as ``qualified_name``, replacing all earlier rows.

    Partitioned tables are written in static overwrite mode, so partitions
    that the new rows do not touch are removed as well. Returns the location.
    """
    location = storage.location(qualified_name)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.saveAsTable(qualified_name)
    return location


def replace_table(
    df: DataFrame,
    qualified_name: str,
    storage: Storage,
    partition_by: list[str] | None = None,
) -> str:
    """Drop a table if present and write it again, possibly with a new schema."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    return write_table(df, qualified_name, storage, partition_by)


def write_layer(
    spark: SparkSession,
    storage: Storage,
    namespace: str,
    tables: dict[str, DataFrame],
    replace: bool = False,
) -> dict[str, str]:
    """Create a layer's namespace if absent and publish a set of tables in it."""
    ensure_namespace(spark, storage, namespace)
    put = replace_table if replace else write_table
    return {name: put(df, f"{namespace}.{name}", storage) for name, df in tables.items()}


def read_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a published table by its qualified name."""
    return spark.read.table(qualified_name)


def set_property(spark: SparkSession, qualified_name: str, key: str, value: str) -> None:
    """Note a property of a stored table."""
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('{key}' = '{text}')")


def table_property(spark: SparkSession, qualified_name: str, key: str) -> str | None:
    """A stored table's property; None if table or property are missing."""
    if not spark.catalog.tableExists(qualified_name):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()}.get(key)


def replace_partitions(df: DataFrame, qualified_name: str, storage: Storage, column: str, emptied: list[str]) -> None:
    """Replace those partitions of a stored table that ``df`` has rows for, and empty the partitions ``emptied``.

    The table is partitioned by ``column``, a text; its other partitions stay as they are.
    """
    spark = df.sparkSession
    schema = spark.read.table(qualified_name).schema
    writer = df.select(*schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(storage.location(qualified_name))
    nothing = spark.createDataFrame([], StructType([field for field in schema if field.name != column]))
    for value in emptied:
        spark.sql(f"INSERT OVERWRITE {qualified_name} PARTITION ({column} = '{value}') SELECT * FROM {{nothing}}", nothing=nothing)
    spark.catalog.recoverPartitions(qualified_name)


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over stored tables and the given DataFrames.

    Each keyword names a temporary view of its DataFrame, which later texts may
    use too. A view keeps the plan it was given: filtering the DataFrame
    afterwards does not change what the view returns.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def sql_once(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Like ``sql``, with names that hold for this text only.

    A name hides a stored table or view of that name, in any case. Afterwards it
    means what it meant before.
    """
    views = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    hidden = {name: spark.table(name) for name in frames if name.lower() in views}
    try:
        # The text is resolved here, so its result no longer needs the names.
        return sql(spark, text, **frames)
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)
