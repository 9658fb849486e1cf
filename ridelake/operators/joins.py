"""Lookup joins.

Lookups (payment types, rate codes, zones) are tiny and do not grow with the
trip feeds. A broadcast is hinted only where the size is proven: by the
caller (``small=True``). Otherwise the planner decides from its own size
estimate - a file-backed lookup below
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a bigger one is
shuffle-joined - and AQE re-checks with run-time sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_lookup(
    trips: DataFrame,
    dim: DataFrame,
    trip_key: Column,
    dim_key: str,
    out_key: str,
    out_order: list[str],
    small: bool | None = None,
    keep_unused: bool = True,
) -> DataFrame:
    """Full outer join of trips to a lookup, without shuffling the trips.

    Result rows are the trips left-joined to the lookup, plus one row per
    lookup row whose key no trip matched, with every trip column NULL. The
    merged key ``out_key`` keeps the trip's own text, and for the extra rows
    takes the lookup key as text.

    A plain full outer join cannot be broadcast, so Spark would sort-merge
    join all trips on a key with a handful of values - a few tasks would do
    all the work. Here the trips are broadcast-joined instead, and the keys
    they used are gathered by a pruned second read; they are a subset of the
    lookup's keys. With ``keep_unused=False`` it is a plain left join.
    """
    side = F.broadcast(dim) if small else dim
    probe = "_trip_key"
    joined = trips.withColumn(probe, trip_key).join(side, F.col(probe) == F.col(dim_key), "left")
    matched = joined.drop(probe, dim_key)
    if not keep_unused:
        return matched.select(*out_order)
    used = joined.where(F.col(dim_key).isNotNull()).select(dim_key).distinct()
    unused = dim.join(F.broadcast(used) if small else used, dim_key, "left_anti")
    extra = unused.withColumn(out_key, F.col(dim_key).cast("string")).drop(dim_key)
    return matched.unionByName(extra, allowMissingColumns=True).select(*out_order)
