"""Profiling and data-quality reports over bronze and silver rows.

Stage sizes, funnels and per-column profiles are each computed in one pass:
one aggregation with several conditional counts, turned into rows with
``unpivot`` afterwards, instead of one Spark job per count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.filters import first_failed_rule
from ridelake.plans.extract import Lookups, typed
from ridelake.plans.feeds import KEEP, TEXT, FeedSpec
from ridelake.plans.reports import duration_minutes, union_all
from ridelake.plans.transform import clean_rules

# -- stage sizes ----------------------------------------------------------------


def stage_counts(stages: DataFrame, lookups: Lookups, feed: str) -> DataFrame:
    """Rows at each stage (raw, cleaned, rate_joined, silver) from annotated bronze.

    The silver count adds one row per payment lookup row whose key no kept
    trip matched. The set of matched keys is gathered in the same pass; it is
    a subset of the lookup's keys, so it is as small as the lookup.
    """
    key = lookups.payment_cols[0]
    # Keys are wrapped in structs so that lookup rows whose key is NULL are
    # kept (collect_list skips NULL values); such a row never matches a trip.
    lookup_keys = lookups.payment.agg(F.collect_list(F.struct(F.col(key).alias("k")))).scalar()
    agg = stages.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if("kept").alias("cleaned"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("rate_rows"))), F.lit(0)).cast("long").alias("rate_joined"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("silver_rows"))), F.lit(0)).cast("long").alias("trip_rows"),
        F.collect_set(F.when(F.col("kept"), F.col("pay_key"))).alias("used"),
    )
    unused = F.size(F.filter("lookup_keys", lambda s: s["k"].isNull() | ~F.array_contains(F.col("used"), s["k"])))
    wide = agg.withColumn("lookup_keys", lookup_keys).select(
        F.lit(feed).alias("feed"), "raw", "cleaned", "rate_joined",
        (F.col("trip_rows") + unused).cast("long").alias("silver"),
    )
    return wide.unpivot("feed", ["raw", "cleaned", "rate_joined", "silver"], "stage", "rows")


def cleaning_funnel(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows left after each successive cleaning rule, in one aggregation."""
    rules = clean_rules(spec)
    sofar = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s1")]
    names = ["bronze"]
    for i, r in enumerate(rules, start=2):
        sofar = sofar & F.coalesce(r.predicate, F.lit(False))
        aggs.append(F.count_if(sofar).alias(f"s{i}"))
        names.append(r.name)
    wide = bronze.agg(*aggs)
    steps = [
        F.struct(F.lit(i).alias("step_no"), F.lit(n).alias("step"), F.col(f"s{i}").alias("rows"))
        for i, n in enumerate(names, start=1)
    ]
    return wide.select(F.explode(F.array(*steps)).alias("s")).select(
        F.lit(spec.name).alias("feed"), "s.step_no", "s.step", "s.rows"
    )


def reconcile(stages: DataFrame, feed: str) -> DataFrame:
    """Bronze rows per source file, and how many silver rows each file yields."""
    return stages.groupBy("src_file").agg(
        F.lit(feed).alias("feed"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("silver_rows"))), F.lit(0)).cast("long").alias("silver_rows"),
    ).select("feed", "src_file", "bronze_rows", "silver_rows")


# -- profiles -------------------------------------------------------------------


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rides"))


def distinct_values(df: DataFrame, feed: str, columns: dict[str, Column]) -> DataFrame:
    """Distinct (column, value-as-text) pairs, NULL kept, from one pass."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c.cast("string").alias("value")) for n, c in columns.items()])
    return (
        df.select(F.explode(pairs).alias("p"))
        .select(F.lit(feed).alias("feed"), "p.column_name", "p.value")
        .distinct()
    )


PROFILE_COLUMNS = ("total_amount", "trip_distance", "passenger_count")


def profile(bronze: DataFrame, spec: FeedSpec, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, min, quartiles and max of the total, distance and passenger columns.

    Approximate quartiles use Spark's mergeable quantile sketch (rank error
    about 1/``accuracy``). Exact quartiles rank the few values around the
    approximate ones.
    """
    cols = {"total_amount": spec.total, "trip_distance": spec.trip_distance, "passenger_count": spec.passenger_count}
    aggs = []
    for name, src in cols.items():
        v = F.col(src).cast("double")
        aggs += [
            F.count(v).alias(f"{name}__n"),
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.75], accuracy).alias(f"{name}__q"))
    wide = bronze.agg(*aggs)
    rows = []
    for name in cols:
        q25 = F.col(f"{name}__q")[0] if not exact else F.lit(None).cast("double")
        q75 = F.col(f"{name}__q")[1] if not exact else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__n").alias("n"),
                F.col(f"{name}__min").alias("min"),
                q25.alias("p25"),
                q75.alias("p75"),
                F.col(f"{name}__max").alias("max"),
            )
        )
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(spec.name).alias("feed"), "r.*")
    if not exact:
        return out
    quart = exact_quartiles(bronze, cols, spec.name)
    return out.drop("p25", "p75").join(quart, ["feed", "column_name"], "left").select(
        "feed", "column_name", "n", "min", "p25", "p75", "max"
    )


def exact_quartiles(df: DataFrame, cols: dict[str, str], feed: str) -> DataFrame:
    """p25/p75: smallest value with at least 25%/75% of values at or below it.

    A quantile sketch brackets each quartile between two values that hold about
    a thousandth of all rows between them. One pass then counts the rows below
    the bracket, and only the values inside it are ranked, so no task sees all
    distinct values of a column.
    """
    quartiles, margin = {"p25": 1, "p75": 3}, 0.0005
    value = {name: F.col(column).cast("double") for name, column in cols.items()}
    around = [quarters / 4 + side for quarters in quartiles.values() for side in (-margin, margin)]
    found = df.agg(*[F.percentile_approx(v, around, 10_000).alias(name) for name, v in value.items()]).first()
    searches = [
        (name, quartile, quarters, found[name][2 * i], found[name][2 * i + 1])
        for name in cols
        if found[name]
        for i, (quartile, quarters) in enumerate(quartiles.items())
    ]
    out = df.sparkSession.createDataFrame([(name,) for name in cols], "column_name string").withColumn("feed", F.lit(feed))
    if not searches:
        return out.withColumns({quartile: F.lit(None).cast("double") for quartile in quartiles})
    ranks = df.agg(
        *[F.count(value[name]).alias(f"{name} {quartile} n") for name, quartile, *_ in searches],
        *[F.count_if(value[name] < low).alias(f"{name} {quartile} below") for name, quartile, _, low, _ in searches],
    ).first()
    inside = [
        F.when(
            value[name].between(low, high),
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(quartile).alias("quartile"),
                F.lit(ranks[f"{name} {quartile} below"]).alias("below"),
                F.lit(ranks[f"{name} {quartile} n"] * quarters).alias("wanted"),
                value[name].alias("v"),
            ),
        )
        for name, quartile, quarters, low, high in searches
    ]
    keys = ["column_name", "quartile", "below", "wanted"]
    counts = (
        df.select(F.explode(F.array_compact(F.array(*inside))).alias("p")).select("p.*").groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    )
    up_to = F.col("below") + F.sum("c").over(Window.partitionBy(*keys).orderBy("v"))
    reached = counts.withColumn("reached", up_to * 4 >= F.col("wanted")).where("reached")
    wide = reached.groupBy("column_name").agg(*[F.min(F.when(F.col("quartile") == q, F.col("v"))).alias(q) for q in quartiles])
    return out.join(wide, "column_name", "left")


# -- quality checks -----------------------------------------------------------------


def data_quality(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per typed column: rows, missing (NULL or '') and unparsable values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = []
    for name, kind in spec.typing:
        if kind in (KEEP, TEXT) or name not in raw.columns:
            continue
        src = F.col(name)
        missing = src.isNull() | (src == "")
        bad = ~missing & typed(src, kind, raw.schema[name].dataType).isNull()
        aggs += [F.count_if(missing).alias(f"{name}__m"), F.count_if(bad).alias(f"{name}__u")]
        names.append(name)
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"{n}__m").alias("missing"),
            F.col(f"{n}__u").alias("unparsable"),
        )
        for n in names
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(spec.name).alias("feed"), "r.*")


def late_arrivals(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows whose pickup month differs from their file's month, by lag."""
    file_month = F.nullif(F.regexp_extract("src_file", r"_tripdata_([0-9]{4}-[0-9]{2})", 1), F.lit(""))
    fm = F.to_date(F.concat(file_month, F.lit("-01")))
    pickup = F.col(spec.pickup)
    lag = (F.year(fm) * 12 + F.month(fm)) - (F.year(pickup) * 12 + F.month(pickup))
    return (
        bronze.where(pickup.isNotNull())
        .select(file_month.alias("file_month"), lag.alias("lag_months"))
        .where(F.col("lag_months") != 0)
        .groupBy(F.lit(spec.name).alias("feed"), "file_month", "lag_months")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_tagged(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Bronze rows with ``reason``: the first cleaning rule failed, NULL if none."""
    return bronze.withColumn("reason", first_failed_rule(clean_rules(spec)))


def duration_anomalies(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    minutes = duration_minutes(spec.pickup, spec.dropoff)
    kind = F.when(minutes < 0, F.lit("negative")).when(minutes > 24 * 60, F.lit("over_day"))
    return (
        bronze.where(F.col(spec.pickup).isNotNull() & F.col(spec.dropoff).isNotNull())
        .select(F.lit(spec.name).alias("feed"), "trip_id", kind.alias("kind"), minutes.alias("minutes"))
        .where(F.col("kind").isNotNull())
    )


def gps_missing_by_vendor(bronze: DataFrame) -> DataFrame:
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    missing = lon.isNull() | lat.isNull() | (lon == 0) | (lat == 0)
    return (
        bronze.groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(missing).alias("no_position"))
        .withColumn("share", F.col("no_position") / F.col("rides"))
    )


def unmatched_codes(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Codes that matched no lookup row, and lookup codes no trip used.

    One pass over the silver rows: each row emits zero, one or two
    (kind, code) tags which are then counted.
    """
    trip = F.col("trip_id").isNotNull()
    rate_code = F.col(spec.rate_key).cast("string") if spec.keep_rate_keys else F.lit(None).cast("string")
    tags = F.array(
        F.when(trip & F.col(spec.rate_lookup_desc).isNull(), F.struct(F.lit("rate").alias("kind"), rate_code.alias("code"), F.lit(1).alias("w"))),
        F.when(trip & F.col(spec.payment_desc).isNull(), F.struct(F.lit("payment").alias("kind"), F.col(spec.payment_key).alias("code"), F.lit(1).alias("w"))),
        F.when(~trip, F.struct(F.lit("unused_payment").alias("kind"), F.col(spec.payment_key).alias("code"), F.lit(0).alias("w"))),
    )
    return (
        silver.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t"))
        .groupBy(F.lit(spec.name).alias("feed"), "t.kind", "t.code")
        .agg(F.sum("t.w").cast("long").alias("rides"))
    )


__all__ = [
    "cleaning_funnel",
    "count_by",
    "data_quality",
    "distinct_values",
    "duration_anomalies",
    "gps_missing_by_vendor",
    "late_arrivals",
    "profile",
    "quarantine_tagged",
    "reconcile",
    "stage_counts",
    "union_all",
    "unmatched_codes",
]
