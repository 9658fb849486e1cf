"""Stationary ranks (PageRank with teleport) and cheapest routes of a weighted directed graph.

Ranks are a DataFrame of (node, rank) updated by joins and aggregations, so
the graph never has to fit in one task. Lineage is cut every step by
writing the ranks to the shared checkpoint folder; the only values that
reach the driver are the node count and one maximum change per step.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.catalog import Storage


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared ``spark.checkpoint.dir``; only when none is set, a
    folder under the storage root (shared storage, never a local temp dir)."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{Storage.of(spark).root}/_checkpoints").rstrip("/")


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _step(ranks: DataFrame, trans: DataFrame, n: int, damping: float, dangling: float) -> DataFrame:
    side = ranks.select(F.col("node").alias("src"), "rank")
    contrib = (
        trans.join(side, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
    )
    base = (1.0 - damping) / n + damping * dangling / n
    return ranks.select("node", "dangling", F.col("rank").alias("r0")).join(
        contrib, "node", "left"
    ).select(
        "node",
        "dangling",
        "r0",
        (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
) -> DataFrame:
    """Ranks of the nodes of ``edges`` (src, dst, weight).

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{u: W(u)=0} r(u)/N),
    starting from 1/N, until no rank moves by more than ``tol`` in one step.

    Each step's ranks are written as Parquet under the checkpoint folder and
    read back, so the next step starts from stored rows and a lost executor
    costs at most the current step; two folders are used in turn so a step
    never overwrites what it reads. One small job per step then returns the
    largest change and the mass on dangling nodes, which the next step uses
    as a constant. Each step shrinks the distance to the result by ``damping``,
    which bounds the number of steps; a graph that exceeds the bound raises.
    Only the last ranks, which the result reads, stay in the checkpoint folder.
    """
    spark = edges.sparkSession
    work = f"{checkpoint_dir(spark)}/pagerank-{uuid.uuid4().hex}"
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")).write.parquet(
        f"{work}/transitions"
    )
    trans = spark.read.parquet(f"{work}/transitions")
    (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), "W"), "node", "left")
        .select("node", F.col("W").isNull().alias("dangling"))
        .write.parquet(f"{work}/nodes")
    )
    nodes = spark.read.parquet(f"{work}/nodes")
    n, dangling_nodes = nodes.agg(F.count(F.lit(1)), F.count_if("dangling")).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling = dangling_nodes / n
    # The ranks start at most 2 apart from the result, summed over all nodes.
    for step in range(math.ceil(math.log(tol / 4, damping)) + 2):
        path = f"{work}/ranks-{step % 2}"
        _step(ranks, trans, n, damping, dangling).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        moved, dangling = written.agg(
            F.max(F.abs(F.col("rank") - F.col("r0"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = written.drop("r0")
        if moved <= tol:
            for finished in ("transitions", "nodes", f"ranks-{(step + 1) % 2}"):
                discard(spark, f"{work}/{finished}")
            return ranks.select("node", "rank")
    raise ArithmeticError(f"ranks still move by {moved} after {step + 1} steps; tol is too small for double precision")


def cheapest_routes(edges: DataFrame) -> DataFrame:
    """Least total cost from each node to every other that a chain of ``edges`` reaches.

    ``edges`` has ``src``, ``dst`` and a positive whole ``cost``, and so has the
    result. Each step extends the routes that the step before has found or improved
    by one edge and keeps the cheapest of each pair, until none improves. Routes are
    written to the checkpoint folder after every step, in two folders in turn; only
    the last ones, which the result reads, stay there.
    """
    spark = edges.sparkSession
    work = f"{checkpoint_dir(spark)}/routes-{uuid.uuid4().hex}"
    single = edges.where("src != dst").groupBy("src", "dst").agg(F.min("cost").alias("cost"))
    single.write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    step = edges.select(F.col("src").alias("via"), "dst", F.col("cost").alias("more"))
    routes = edges.withColumn("improved", F.lit(True))
    turn = 0
    while True:
        longer = (
            routes.where("improved")
            .select("src", F.col("dst").alias("via"), "cost")
            .join(step, "via")
            .where("src != dst")
            .select("src", "dst", (F.col("cost") + F.col("more")).alias("cost"), F.lit(None).cast("long").alias("before"))
        )
        best = (
            routes.select("src", "dst", "cost", F.col("cost").alias("before"))
            .unionByName(longer)
            .groupBy("src", "dst")
            .agg(F.min("cost").alias("cost"), F.max("before").alias("before"))
        )
        improved = F.col("before").isNull() | (F.col("cost") < F.col("before"))
        path = f"{work}/routes-{turn}"
        best.select("src", "dst", "cost", improved.alias("improved")).write.mode("overwrite").parquet(path)
        routes = spark.read.parquet(path)
        turn = 1 - turn
        if routes.where("improved").isEmpty():
            for finished in ("edges", f"routes-{turn}"):
                discard(spark, f"{work}/{finished}")
            return routes.drop("improved")
