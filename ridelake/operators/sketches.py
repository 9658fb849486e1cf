"""Approximate aggregates built on Spark's mergeable sketches.

Each sketch is built per task and merged after the shuffle, so its cost does
not depend on how rows are spread over keys: a hot key still ships one small
sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2**14 buckets, about 0.8% standard error; small sets are
# kept as exact coupon lists, so counts in the low hundreds come out exact.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[Column | str], value: Column | str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group of ``keys``."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)).alias(name))


def approx_quantiles(
    df: DataFrame,
    keys: list[Column | str],
    value: str,
    probs: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact count and approximate quantiles of non-NULL ``value`` per group."""
    q = F.percentile_approx(F.col(value), list(probs.values()), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*[c for c in out.columns if c != "_q"], *[F.col("_q")[i].alias(n) for i, n in enumerate(probs)])


def heavy_hitters(df: DataFrame, key: Column, name: str, min_share: float, count_name: str = "rides") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counts are combined map-side, so each task ships one partial count per key
    it saw; the total is a scalar subquery over the same rows. NULL keys count
    towards the total but are never reported.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.select(key.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return counts.where(F.col(count_name) >= F.lit(min_share) * total)
