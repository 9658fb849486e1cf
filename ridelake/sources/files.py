"""File sources: landed feed tables, CSV drops and lookup files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.casting import to_int


@dataclass(frozen=True)
class RawTables:
    """Landed tables kept as one Parquet dataset per name under ``folder``.

    ``table("yellow_trips")`` reads ``<folder>/yellow_trips.parquet``, which may
    be a single file or a directory of part files.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def feed(self, name: str) -> DataFrame:
        """A trip feed. Its splits come from the files as landed: on a cluster
        there are far more splits than cores, so no repartition is added."""
        return self.table(name)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by location.

    A missing path or a format with no installed connector raises; it never
    yields an empty result.
    """
    return spark.read.format(fmt).load(path)


def read_csv(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    check_headers: bool = False,
    schema=None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a directory of headered CSV files.

    Without ``infer`` every column is text. Files are mapped to the first
    header by position; ``check_headers`` makes Spark compare each file's
    header with the schema and raise on a mismatch instead. A declared
    ``schema`` avoids the extra inference pass over the data. A quote inside a
    quoted field is doubled. With ``line_breaks`` quoted fields may span lines,
    for which each file is read by one task.
    """
    reader = spark.read.option("header", True).option("enforceSchema", not check_headers)
    reader = reader.option("escape", '"').option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lookup(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a single headered CSV lookup and make its key column an int."""
    df = read_csv(spark, path)
    return df.withColumn(key, to_int(F.col(key)))


def file_inventory(df: DataFrame, file_col: str = "src_file", id_col: str = "trip_id") -> DataFrame:
    """Rows and distinct record ids per source file.

    ``rows`` counts every delivered row; ``records`` counts distinct ids, so
    the difference is the number of repeated deliveries in that file.
    """
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(id_col)).alias("records"),
    )
