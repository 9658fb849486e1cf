"""Reports over silver trips (and bronze for-hire rows).

Every report is an aggregation that Spark combines map-side before it
shuffles, so a hot key (one busy zone, one big base) only ever moves one
partial row per task. Rankings and shares are computed over the aggregated
rows, never over raw trips, and global top-k uses Spark's distributed
take-ordered rather than a window over a whole feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import month_text
from ridelake.functions.casting import normalize_base, to_int
from ridelake.plans.feeds import FeedSpec

COMMON_COLUMNS = [
    "feed",
    "trip_id",
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "passengers",
    "distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
    "payment_desc",
    "rate_desc",
    "pickup_weekday",
    "hour_of_day",
    "peak_non_peak",
    "season",
]


def common_shape(silver_trips: DataFrame, spec: FeedSpec) -> DataFrame:
    """Silver trip rows of one feed in the shape shared by all feeds."""
    return silver_trips.where(F.col("trip_id").isNotNull()).select(
        F.lit(spec.name).alias("feed"),
        F.col("trip_id"),
        F.col(spec.vendor).alias("vendor_id"),
        F.col(spec.pickup).alias("pickup_at"),
        F.col(spec.dropoff).alias("dropoff_at"),
        F.col(spec.passenger_count).alias("passengers"),
        F.col(spec.trip_distance).alias("distance"),
        F.col(spec.fare).alias("fare_amount"),
        F.col(spec.tip).alias("tip_amount"),
        F.col(spec.tolls).alias("tolls_amount"),
        F.col(spec.total).alias("total_amount"),
        F.col(spec.payment_key).alias("payment_type"),
        F.col(spec.payment_desc).alias("payment_desc"),
        F.col(spec.rate_lookup_desc).alias("rate_desc"),
        F.col("pick_up_of_the_week").alias("pickup_weekday"),
        F.col("hour_of_day"),
        F.col("peak_non_peak"),
        F.col("season"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Drop-off minus pickup in minutes, exact to the microsecond."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def share_within(df: DataFrame, part: list[str], count_col: str = "rides") -> Column:
    """``count_col`` over its total within ``part`` - over aggregated rows only."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*part))


# -- monthly and calendar reports -------------------------------------------


def monthly_rides(trips: DataFrame, fhv: DataFrame | None = None) -> DataFrame:
    """Trips per feed and pickup month ('yyyy-MM'); NULL pickups left out."""
    parts = [trips.select("feed", F.col("pickup_at"))]
    if fhv is not None:
        parts.append(fhv.select(F.lit("fhv").alias("feed"), F.col("pickup_datetime").alias("pickup_at")))
    rows = union_all(parts).where(F.col("pickup_at").isNotNull())
    return rows.groupBy("feed", month_text("pickup_at").alias("month")).agg(F.count(F.lit(1)).alias("rides"))


def market_share(monthly: DataFrame) -> DataFrame:
    """Each feed's share of the month's trips over all feeds."""
    return monthly.where(F.col("rides") > 0).select(
        "month", "feed", "rides", share_within(monthly, ["month"]).alias("share")
    )


def revenue_by_month(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("pickup_at").isNotNull())
        .groupBy("feed", month_text("pickup_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare"),
            F.sum("tip_amount").alias("tips"),
            F.sum("total_amount").alias("takings"),
        )
    )


def tip_share_by_payment(trips: DataFrame) -> DataFrame:
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)
    return trips.groupBy("feed", "payment_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped"),
        (F.sum(F.when(both, F.col("tip_amount"))) / F.sum(F.when(both, F.col("fare_amount")))).alias("tip_rate"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("pickup_at").isNotNull())
        .groupBy("feed", "pickup_weekday", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    minutes = duration_minutes("pickup_at", "dropoff_at")
    timed = F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull()
    ok = timed & (minutes >= 0)
    return trips.groupBy("feed", "season").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(timed).alias("timed"),
        F.count_if(timed & (minutes < 0)).alias("negative"),
        F.avg(F.when(ok, minutes)).alias("avg_minutes"),
        F.max(F.when(ok, minutes)).alias("max_minutes"),
    )


def avg_speed_by_hour(trips: DataFrame, max_hours: float = 6.0) -> DataFrame:
    hours = duration_minutes("pickup_at", "dropoff_at") / 60.0
    usable = trips.where((hours > 0) & (hours <= max_hours) & F.col("distance").isNotNull())
    return usable.groupBy("feed", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("distance") / F.sum(hours)).alias("mph"),
    )


def airport_rides(yellow_trips: DataFrame, rate_code: int = 2) -> DataFrame:
    """Monthly trips at the airport flat rate and their average total."""
    return (
        yellow_trips.where(F.col("trip_id").isNotNull() & (F.col("rate_code") == rate_code))
        .where(F.col("pickup_datetime").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("rides"), F.avg("total_amount").alias("avg_total"))
    )


def peak_share_by_weekday(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("pickup_weekday").isNotNull())
        .groupBy("feed", "pickup_weekday")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(F.col("peak_non_peak") == "peak").alias("peak"))
        .withColumn("peak_share", F.col("peak") / F.col("rides"))
    )


def passenger_mix_by_season(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("feed", "season", "passengers").agg(F.count(F.lit(1)).alias("rides"))
    return agg.withColumn("share", share_within(agg, ["feed", "season"]))


def rides_by_rate_code(trips: DataFrame) -> DataFrame:
    return trips.groupBy("feed", F.year("pickup_at").alias("pickup_year"), "rate_desc").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("total_amount").alias("avg_total")
    )


def fare_per_mile_by_year(trips: DataFrame) -> DataFrame:
    usable = trips.where(
        F.col("pickup_at").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("distance") > 0)
    )
    return usable.groupBy("feed", F.year("pickup_at").alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("distance")).alias("fare_per_mile"),
    )


def vendor_share_by_year(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("feed", F.year("pickup_at").alias("pickup_year"), "vendor_id").agg(
        F.count(F.lit(1)).alias("rides")
    )
    return agg.withColumn("share", share_within(agg, ["feed", "pickup_year"]))


def green_trip_type_by_month(green_trips: DataFrame) -> DataFrame:
    return (
        green_trips.where(F.col("trip_id").isNotNull() & F.col("lpep_pickup_datetime").isNotNull())
        .groupBy(month_text("lpep_pickup_datetime").alias("month"), F.col("Trip_type").alias("trip_type"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def daily_takings_rank(trips: DataFrame) -> DataFrame:
    # Sums of decimals do not depend on the order of the trips, so equal takings stay equal.
    amount = F.col("total_amount").try_cast("decimal(28,8)")
    daily = (
        trips.where(F.col("pickup_at").isNotNull())
        .groupBy("feed", F.to_date("pickup_at").alias("pickup_date"))
        .agg(F.coalesce(F.sum(amount), F.lit(0)).alias("takings"))
    )
    w = Window.partitionBy("feed", F.date_format("pickup_date", "yyyy-MM")).orderBy(F.col("takings").desc())
    return daily.withColumn("rank_in_month", F.rank().over(w)).withColumn("takings", F.col("takings").cast("double"))


def rolling_daily_rides(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips with a trailing ``days``-date total (dates without trips count 0).

    Each day's count is fanned out to the ``days`` dates it contributes to and
    summed per date - a distributed aggregation, not one window over all
    dates.
    """
    daily = (
        trips.where(F.col("pickup_at").isNotNull())
        .groupBy(F.to_date("pickup_at").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    spread = daily.select(
        "pickup_date", "rides", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    ).select(F.date_add("pickup_date", F.col("ahead")).alias("pickup_date"), "rides")
    rolled = spread.groupBy("pickup_date").agg(F.sum("rides").alias(f"rides_{days}d"))
    return daily.join(rolled, "pickup_date", "inner")


def cross_midnight_trips(trips: DataFrame) -> DataFrame:
    days = F.date_diff(F.to_date("dropoff_at"), F.to_date("pickup_at"))
    return trips.where(F.col("pickup_at").isNotNull() & F.col("dropoff_at").isNotNull() & (days > 0)).select(
        "feed", "trip_id", "pickup_at", "dropoff_at", days.alias("days")
    )


def longest_trips(trips: DataFrame, feeds: list[str], n: int = 100) -> DataFrame:
    """Top ``n`` trips by distance per feed, ties by trip_id.

    Each feed's top-n is a distributed take-ordered (per-task top-n, then a
    merge of those), so no task ever holds a whole feed.
    """
    order = [F.col("distance").desc(), F.col("trip_id").asc()]
    tops = [
        trips.where((F.col("feed") == f) & F.col("distance").isNotNull())
        .select("feed", "trip_id", "distance", "pickup_at", "total_amount")
        .orderBy(*order)
        .limit(n)
        for f in feeds
    ]
    w = Window.partitionBy("feed").orderBy(*order)
    return union_all(tops).select(
        "feed", F.row_number().over(w).alias("rank"), "trip_id", "distance", "pickup_at", "total_amount"
    )


# -- zone reports ---------------------------------------------------------------


def with_zone_ids(yellow_trips: DataFrame) -> DataFrame:
    """Yellow trip rows with pickup and drop-off zone ids read as ints."""
    return yellow_trips.where(F.col("trip_id").isNotNull()).withColumns(
        {
            "pu_zone": to_int(F.col("pickup_location_id")),
            "do_zone": to_int(F.col("dropoff_location_id")),
        }
    )


def _zones(zones: DataFrame, small: bool, cols: list[str]) -> DataFrame:
    z = zones.select(F.col("LocationID").alias("location_id"), *cols)
    return F.broadcast(z) if small else z


def pickups_by_zone(trips: DataFrame, zones: DataFrame, small_zones: bool) -> DataFrame:
    agg = trips.groupBy(F.col("pu_zone").alias("location_id")).agg(F.count(F.lit(1)).alias("rides"))
    z = _zones(zones, small_zones, [F.col("Borough").alias("borough"), F.col("Zone").alias("zone")])
    return agg.join(z, "location_id", "left").select("location_id", "borough", "zone", "rides")


def zone_flow_matrix(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("rides"), F.avg("trip_distance").alias("avg_distance")
    )


def borough_daily_rides(trips: DataFrame, zones: DataFrame, small_zones: bool) -> DataFrame:
    """Trips per pickup date and borough; zone rows are pre-aggregated first."""
    per_zone = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), F.col("pu_zone").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    z = _zones(zones, small_zones, [F.col("Borough").alias("borough")])
    return (
        per_zone.join(z, "location_id", "left")
        .groupBy("pickup_date", "borough")
        .agg(F.sum("rides").alias("rides"))
    )


def top_pickup_zones(trips: DataFrame, n: int = 5) -> DataFrame:
    agg = (
        trips.where(F.col("pickup_datetime").isNotNull() & F.col("pu_zone").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"), F.col("pu_zone").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    w = Window.partitionBy("month").orderBy(F.col("rides").desc(), F.col("location_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("month", "rank", "location_id", "rides")


def zone_busiest_hour(trips: DataFrame) -> DataFrame:
    agg = (
        trips.where(F.col("pu_zone").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy(F.col("pu_zone").alias("location_id"), F.col("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    w = Window.partitionBy("location_id").orderBy(F.col("rides").desc(), F.col("hour_of_day").asc())
    return (
        agg.withColumn("pos", F.row_number().over(w))
        .withColumn("total", F.sum("rides").over(Window.partitionBy("location_id")))
        .where(F.col("pos") == 1)
        .select("location_id", F.col("hour_of_day").alias("busiest_hour"), "rides", "total")
    )


def top_zone_pairs(trips: DataFrame, zones: DataFrame, small_zones: bool, n: int = 20) -> DataFrame:
    order = [F.col("rides").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    pairs = (
        trips.where(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull())
        .groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .orderBy(*order)
        .limit(n)
    )
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("name"))
    names = F.broadcast(names) if small_zones else names
    pu = names.select(F.col("location_id").alias("pickup_zone"), F.col("name").alias("pickup_name"))
    do = names.select(F.col("location_id").alias("dropoff_zone"), F.col("name").alias("dropoff_name"))
    # Ranks are numbered over the n rows the take-ordered kept, never over trips.
    w = Window.orderBy(*order)
    return (
        pairs.join(pu, "pickup_zone", "left")
        .join(do, "dropoff_zone", "left")
        .select(F.row_number().over(w).alias("rank"), "pickup_zone", "dropoff_zone", "pickup_name", "dropoff_name", "rides")
    )


# -- for-hire reports -------------------------------------------------------------


def with_base(fhv: DataFrame) -> DataFrame:
    return fhv.withColumn("base", normalize_base(F.col("dispatching_base_num")))


def fhv_trips_by_base(fhv: DataFrame) -> DataFrame:
    return with_base(fhv).groupBy("base").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("trip_id").alias("records"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def fhv_top_bases_by_month(fhv: DataFrame, n: int = 10) -> DataFrame:
    agg = (
        with_base(fhv)
        .where(F.col("base").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"), "base")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), F.col("base").asc())
    return agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "month", "rank", "base", "trips"
    )


def fhv_monthly_by_zone(fhv: DataFrame, zones: DataFrame, small_zones: bool) -> DataFrame:
    agg = (
        fhv.where(F.col("pickup_datetime").isNotNull() & F.col("PUlocationID").isNotNull())
        .groupBy(month_text("pickup_datetime").alias("month"), F.col("PUlocationID").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(F.col("SR_Flag") == 1).alias("shared"))
    )
    z = _zones(zones, small_zones, [F.col("Borough").alias("borough")])
    return agg.join(z, "location_id", "left").select("month", "location_id", "borough", "rides", "shared")
