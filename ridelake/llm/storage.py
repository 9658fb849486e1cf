"""Cutting lineage with checkpoints in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's own folder below ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None and context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ridelake-checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, from where lost parts are read again."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the checkpoint folder, and read back."""
    path = f"{checkpoint_folder(df.sparkSession)}/{name}-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def kept_documents(docs: DataFrame, decided: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decided`` (``place``, ``kept``) keeps.

    ``place`` is the hash of key and text. Of rows that share both, one stays.
    """
    places = decided.where("kept").select("place").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("place"))
    return rows.join(places, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
