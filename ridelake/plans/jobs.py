"""Jobs: each takes a Spark session and the folder of landed tables.

These are the entry points a scheduler calls. Jobs that publish tables write
them under the session's storage root (see ``ridelake.sources.catalog``) and
return what they stored, read back from the catalog. Report jobs derive the
layers they need lazily, so each report is one Spark query that Catalyst can
prune and push down end to end.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import add_calendar, month_text
from ridelake.functions.casting import normalize_base, to_int
from ridelake.operators import sampling, sketches
from ridelake.operators.filters import apply_rules
from ridelake.operators.graph import checkpoint_dir, discard, pagerank
from ridelake.operators.models import fit_predict_classifier, fit_predict_regression, seasonal_median_forecast
from ridelake.plans import aggregate, extract, incremental, movements, old_codes, pipeline, quality, reports, summaries
from ridelake.plans.extract import to_bronze
from ridelake.plans.transform import clean_rules, refine_trips
from ridelake.streaming import feeds as feeds_stream
from ridelake.plans.feeds import FHV, GREEN, YELLOW, FeedSpec
from ridelake.plans.pipeline import FeedInputs
from ridelake.sources.catalog import (
    Storage,
    ensure_namespace,
    read_table,
    replace_table,
    set_property,
    sql_once,
    table_property,
    write_layer,
    write_table,
)
from ridelake.sources.files import file_inventory, read_csv, read_path


def _publish_lookups(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    inputs = FeedInputs(spark, folder)
    pipeline.publish_lookups(spark, inputs, spec, Storage.of(spark))
    return extract.lookup_rows(pipeline.stored_lookups(spark, spec), spec.name)


def extract_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Type the payment and rate lookups and publish them for both feeds.

    Returns one (feed, lookup, code, description) row per stored lookup row.
    """
    return _publish_lookups(spark, folder, YELLOW).unionByName(_publish_lookups(spark, folder, GREEN))


def _extract(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    pipeline.publish_bronze(spark, FeedInputs(spark, folder), spec, Storage.of(spark))
    return read_table(spark, spec.bronze_name)


def extract_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw yellow feed into the bronze yellow table; no row removed."""
    return _extract(spark, folder, YELLOW)


def extract_green(spark: SparkSession, folder: str) -> DataFrame:
    """Type the green feed, with storable names, into the bronze green table."""
    return _extract(spark, folder, GREEN)


def extract_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """Type the for-hire dispatch feed into its bronze table; no row removed."""
    return _extract(spark, folder, FHV)


def extract_csv_feed(spark: SparkSession, path: str, spec: FeedSpec, **reading: bool) -> DataFrame:
    """Type a feed landed as headered CSV files and publish its bronze table.

    ``reading`` goes to ``extract.bronze_from_csv``.
    """
    storage = Storage.of(spark)
    ensure_namespace(spark, storage, spec.bronze_ns)
    write_table(extract.bronze_from_csv(spark, path, spec, **reading), spec.bronze_name, storage)
    return read_table(spark, spec.bronze_name)


def extract_csv_lookups(spark: SparkSession, payments: str, rates: str, zones: str) -> DataFrame:
    """Type the lookups from their headered CSV files and publish them as bronze tables.

    Returns one (lookup, code, description) row per row of each file.
    """
    payment_raw, rate_raw, zones_raw = (read_csv(spark, path, line_breaks=True) for path in (payments, rates, zones))
    storage = Storage.of(spark)
    for spec in (YELLOW, GREEN):
        typed = extract.bronze_lookups(payment_raw, rate_raw, spec)
        write_layer(spark, storage, spec.bronze_ns, {"payment_ref": typed.payment, "rate_code_ref": typed.rate})
    write_layer(spark, storage, YELLOW.bronze_ns, {"zone_ref": extract.typed_zones(zones_raw)})
    zone_rows = read_table(spark, f"{YELLOW.bronze_ns}.zone_ref").select(
        F.lit("zone").alias("lookup"), F.col("LocationID").alias("code"), F.col("Zone").alias("description")
    )
    return extract.lookup_rows(pipeline.stored_lookups(spark, YELLOW), YELLOW.name).drop("feed").unionByName(zone_rows)


def _transform(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    storage = Storage.of(spark)
    silver = FeedInputs(spark, folder).silver(spec)
    ensure_namespace(spark, storage, spec.silver_ns)
    replace_table(silver, spec.silver_name, storage)
    set_property(spark, spec.silver_name, pipeline.SOURCE, folder)
    return read_table(spark, spec.silver_name)


def transform_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, label and join bronze yellow trips; publish the silver table."""
    return _transform(spark, folder, YELLOW)


def transform_green(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, label and join bronze green trips; publish the silver table."""
    return _transform(spark, folder, GREEN)


def aggregate_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow ride counts by season, pickup weekday and report year."""
    return aggregate.ride_counts(FeedInputs(spark, folder).silver(YELLOW), YELLOW)


def aggregate_green(spark: SparkSession, folder: str) -> DataFrame:
    """Green ride counts by season, known season, years present, report year."""
    return aggregate.ride_counts(FeedInputs(spark, folder).silver(GREEN), GREEN)


def run_yellow_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the yellow feed end to end through stored tables; return its counts."""
    return pipeline.run_feed(spark, folder, YELLOW)


def run_green_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the green feed end to end through stored tables; return its counts."""
    return pipeline.run_feed(spark, folder, GREEN)


# -- shared inputs of the reports -------------------------------------------------


def _trips(inputs: FeedInputs) -> DataFrame:
    """Silver trip rows of both feeds in the common shape."""
    return reports.common_shape(inputs.silver_trips(YELLOW), YELLOW).unionByName(
        reports.common_shape(inputs.silver_trips(GREEN), GREEN)
    )


def trips_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both silver trip tables in one common shape, marked by feed."""
    return _trips(FeedInputs(spark, folder))


def rides_by_feed_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup month for the yellow, green and for-hire feeds."""
    inputs = FeedInputs(spark, folder)
    return reports.monthly_rides(_trips(inputs), inputs.fhv_bronze())


def market_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's share of all recorded trips per pickup month."""
    inputs = FeedInputs(spark, folder)
    return reports.market_share(reports.monthly_rides(_trips(inputs), inputs.fhv_bronze()))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fares, tips and takings per feed and pickup month."""
    return reports.revenue_by_month(_trips(FeedInputs(spark, folder)))


def tip_share_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how much riders tip, per feed and payment description."""
    return reports.tip_share_by_payment(_trips(FeedInputs(spark, folder)))


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup weekday and hour for each feed."""
    return reports.hourly_demand_profile(_trips(FeedInputs(spark, folder)))


def trip_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trip durations per feed and season, with a count of negative ones."""
    return reports.trip_duration_stats(_trips(FeedInputs(spark, folder)))


def avg_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Average speed in miles per hour by feed and pickup hour."""
    return reports.avg_speed_by_hour(_trips(FeedInputs(spark, folder)))


def airport_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly yellow airport flat-fare trips and their average total."""
    return reports.airport_rides(FeedInputs(spark, folder).silver_trips(YELLOW))


def peak_share_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each weekday's trips labelled peak, per feed."""
    return reports.peak_share_by_weekday(_trips(FeedInputs(spark, folder)))


def passenger_mix_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Trips by passenger count per feed and season, with shares."""
    return reports.passenger_mix_by_season(_trips(FeedInputs(spark, folder)))


def rides_by_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and average total per rate description, feed and pickup year."""
    return reports.rides_by_rate_code(_trips(FeedInputs(spark, folder)))


def fare_per_mile_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fare paid per mile per feed and pickup year."""
    return reports.fare_per_mile_by_year(_trips(FeedInputs(spark, folder)))


def vendor_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of a feed's trips per pickup year."""
    return reports.vendor_share_by_year(_trips(FeedInputs(spark, folder)))


def green_trip_type_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Green street-hail versus dispatched trips per pickup month."""
    return reports.green_trip_type_by_month(FeedInputs(spark, folder).silver_trips(GREEN))


def daily_takings_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup date's takings per feed and its rank within its month."""
    return reports.daily_takings_rank(_trips(FeedInputs(spark, folder)))


def rolling_7day_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Daily yellow trips with a trailing seven-day total."""
    inputs = FeedInputs(spark, folder)
    return reports.rolling_daily_rides(reports.common_shape(inputs.silver_trips(YELLOW), YELLOW), 7)


def cross_midnight_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips whose drop-off falls on a later date than the pickup."""
    return reports.cross_midnight_trips(_trips(FeedInputs(spark, folder)))


def longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 longest silver trips by distance in each feed."""
    return reports.longest_trips(_trips(FeedInputs(spark, folder)), ["yellow", "green"], 100)


def _zone_trips(inputs: FeedInputs) -> DataFrame:
    return reports.with_zone_ids(inputs.silver_trips(YELLOW))


def pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips per pickup zone with the zone's borough and name."""
    inputs = FeedInputs(spark, folder)
    return reports.pickups_by_zone(_zone_trips(inputs), inputs.zones(), inputs.small_zones)


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips between each pickup and drop-off zone pair."""
    return reports.zone_flow_matrix(_zone_trips(FeedInputs(spark, folder)))


def borough_daily_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips per pickup date and pickup borough."""
    inputs = FeedInputs(spark, folder)
    return reports.borough_daily_rides(_zone_trips(inputs), inputs.zones(), inputs.small_zones)


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest yellow pickup zones of each month."""
    return reports.top_pickup_zones(_zone_trips(FeedInputs(spark, folder)), 5)


def zone_busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For each yellow pickup zone, the hour with the most trips."""
    return reports.zone_busiest_hour(_zone_trips(FeedInputs(spark, folder)))


def top_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most travelled yellow zone pairs, with zone names."""
    inputs = FeedInputs(spark, folder)
    return reports.top_zone_pairs(_zone_trips(inputs), inputs.zones(), inputs.small_zones, 20)


def fhv_trips_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire dispatches per base licence with first and last pickup."""
    return reports.fhv_trips_by_base(FeedInputs(spark, folder).fhv_bronze())


def fhv_top_bases_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest for-hire bases in each month."""
    return reports.fhv_top_bases_by_month(FeedInputs(spark, folder).fhv_bronze(), 10)


def fhv_monthly_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire pickups per month and pickup zone, with shared rides."""
    inputs = FeedInputs(spark, folder)
    return reports.fhv_monthly_by_zone(inputs.fhv_bronze(), inputs.zones(), inputs.small_zones)


# -- profiling and quality --------------------------------------------------------


def count_rows_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each feed at each stage from raw rows to the silver table."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all(
        [quality.stage_counts(inputs.stages(s), inputs.lookups(s), s.name) for s in (YELLOW, GREEN)]
    )


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each successive cleaning rule of each feed."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.cleaning_funnel(inputs.bronze(s), s) for s in (YELLOW, GREEN)])


def reconcile_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, how many bronze rows reach each feed's silver table."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.reconcile(inputs.stages(s), s.name) for s in (YELLOW, GREEN)])


def count_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trip rows per vendor code for each feed, before cleaning."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all(
        [
            quality.count_by(inputs.bronze(s).select(F.lit(s.name).alias("feed"), F.col(s.vendor).alias("vendor_id")), "feed", "vendor_id")
            for s in (YELLOW, GREEN)
        ]
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the code columns the cleaning rules inspect."""
    inputs = FeedInputs(spark, folder)
    yellow = quality.distinct_values(inputs.bronze(YELLOW), "yellow", {"payment_type": F.col("payment_type")})
    rules = clean_rules(GREEN)
    screened = apply_rules(inputs.bronze(GREEN), rules[:3])
    required = F.coalesce(rules[3].predicate, F.lit(False))
    codes = {c: F.col(c) for c in ("VendorId", "Trip_type", "Payment_type", "RateCodeID", "Store_and_fwd_flag")}
    green = quality.distinct_values(screened, "green", codes)
    ehail = quality.distinct_values(screened.where(required), "green", {"Ehail_fee": F.col("Ehail_fee")})
    rate_desc = quality.distinct_values(inputs.silver(GREEN), "green", {"RateCodeDesc": F.col("RateCodeDesc")})
    return reports.union_all([yellow, green, ehail, rate_desc])


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate profile (count, min, quartiles, max) of each bronze feed."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.profile(inputs.bronze(s), s) for s in (YELLOW, GREEN)])


def summary_stats_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile (count, min, quartiles, max) of each bronze feed."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.profile(inputs.bronze(s), s, exact=True) for s in (YELLOW, GREEN)])


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of silver yellow by trip_id (NULL last), then payment_type."""
    silver = FeedInputs(spark, folder).silver(YELLOW)
    return silver.orderBy(F.col("trip_id").asc_nulls_last(), F.col("payment_type").asc_nulls_last()).limit(n)


def source_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct records per source file of every feed."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all(
        [
            file_inventory(inputs.raw_feed(s)).select(F.lit(s.name).alias("feed"), "src_file", "rows", "records")
            for s in (YELLOW, GREEN, FHV)
        ]
    )


def yellow_positive_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned yellow trips whose total amount is present and positive."""
    cleaned = apply_rules(FeedInputs(spark, folder).bronze(YELLOW), clean_rules(YELLOW))
    return cleaned.where(F.col("total_amount").isNotNull() & (F.col("total_amount") > 0))


def scan_table_path(spark: SparkSession, folder: str) -> DataFrame:
    """Publish bronze yellow, then read it back by storage location."""
    storage = Storage.of(spark)
    location = pipeline.publish_bronze(spark, FeedInputs(spark, folder), YELLOW, storage)
    return read_path(spark, location, "parquet")


def dedupe_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze yellow with repeated deliveries of a record removed."""
    return FeedInputs(spark, folder).bronze(YELLOW).dropDuplicates(["trip_id"])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per feed and lag."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.late_arrivals(inputs.bronze(s), s) for s in (YELLOW, GREEN, FHV)])


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unparsable raw values per typed column of yellow and for-hire."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.data_quality(inputs.raw_feed(s), s) for s in (YELLOW, FHV)])


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split bronze yellow into passing and quarantined rows in one write.

    The checked table is partitioned by ``status`` ('passed' or
    'quarantined'), so one pass stores both sets and each reads back by
    partition. Returns the quarantined rows with their reason.
    """
    storage = Storage.of(spark)
    tagged = quality.quarantine_tagged(FeedInputs(spark, folder).bronze(YELLOW), YELLOW).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    )
    ensure_namespace(spark, storage, YELLOW.bronze_ns)
    name = f"{YELLOW.bronze_ns}.yellow_cab_trip_checked"
    write_table(tagged, name, storage, partition_by=["status"])
    return read_table(spark, name).where(F.col("status") == "quarantined").select("trip_id", "src_file", "reason")


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes matching no lookup row, and lookup codes no trip uses."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.unmatched_codes(inputs.silver(s), s) for s in (YELLOW, GREEN)])


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze trips with drop-off before pickup or lasting over a day."""
    inputs = FeedInputs(spark, folder)
    return reports.union_all([quality.duration_anomalies(inputs.bronze(s), s) for s in (YELLOW, GREEN)])


def gps_missing_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bronze yellow trips without a pickup position, per vendor."""
    return quality.gps_missing_by_vendor(FeedInputs(spark, folder).bronze(YELLOW))


def publish_silver_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver yellow partitioned by pickup year and month.

    Rows are rebalanced on the partition columns before writing so each
    partition gets a few well-sized files; AQE splits a month that is much
    bigger than the rest instead of giving it to one task.
    """
    storage = Storage.of(spark)
    silver = FeedInputs(spark, folder).silver(YELLOW).withColumns(
        {"pickup_year": F.year("pickup_datetime"), "pickup_month": F.month("pickup_datetime")}
    )
    ensure_namespace(spark, storage, YELLOW.silver_ns)
    name = f"{YELLOW.silver_ns}.yellow_cab_trips_by_month"
    write_table(silver.hint("rebalance", "pickup_year", "pickup_month"), name, storage, ["pickup_year", "pickup_month"])
    return read_table(spark, name).select(*silver.columns)

# -- approximate and sampled reports ------------------------------------------------


def approx_distinct_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct for-hire bases dispatching per pickup month."""
    fhv = FeedInputs(spark, folder).fhv_bronze().where(F.col("pickup_datetime").isNotNull())
    return sketches.approx_distinct(
        fhv, [month_text("pickup_datetime").alias("month")], normalize_base("dispatching_base_num"), "bases"
    )


def approx_daily_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct yellow records and exact rows per pickup date."""
    bronze = FeedInputs(spark, folder).bronze(YELLOW).where(F.col("pickup_datetime").isNotNull())
    return bronze.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", sketches.HLL_LG_K)).alias("records"),
        F.count(F.lit(1)).alias("rows"),
    )


def heavy_hitter_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones holding at least 1% of all yellow rows."""
    raw = FeedInputs(spark, folder).raw_feed(YELLOW)
    return sketches.heavy_hitters(raw, to_int(F.col("pickup_location_id")), "location_id", 0.01)


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per feed and month."""
    trips = _trips(FeedInputs(spark, folder)).where(F.col("pickup_at").isNotNull())
    return sketches.approx_quantiles(
        trips, ["feed", month_text("pickup_at").alias("month")], "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def stratified_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of silver yellow trips, drawn within each season.

    A trip is drawn by its place in the landed files. The rate lookup may list a
    code several times, which repeats the trip; each repeat has its own draw.
    """
    inputs = FeedInputs(spark, folder)
    # Files in different folders of the feed may share a name.
    file = F.substring_index("_metadata.file_path", f"{YELLOW.raw_table}.{inputs.raw.fmt}", -1)
    place = F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row"))
    bronze = to_bronze(inputs.raw_feed(YELLOW).withColumn("_place", place), YELLOW)
    lookups = inputs.lookups(YELLOW)
    code, text = lookups.rate_cols
    number = F.row_number().over(Window.partitionBy(code).orderBy(text))
    numbered = replace(lookups, rate=lookups.rate.withColumn(text, F.struct(F.col(text).alias("text"), number.alias("number"))))
    trips = refine_trips(bronze, numbered, YELLOW)
    rate = F.col(YELLOW.rate_lookup_desc)
    seasons = {"Summer": fraction, "Winter": fraction, None: fraction}
    drawn = sampling.stratified_sample(trips, "season", seasons, [F.col("_place"), rate["number"]], seed)
    return drawn.withColumn(YELLOW.rate_lookup_desc, rate["text"]).drop("_place")


# -- streaming jobs ---------------------------------------------------------------


def _feed_files(folder: str, spec: FeedSpec) -> str:
    """The feed's landed file, or the folder of its part files."""
    return f"{folder}/{spec.raw_table}.parquet*"


def stream_ingest_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest yellow files as they arrive into bronze, typed as the batch extract."""
    return feeds_stream.ingest(spark, _feed_files(folder, YELLOW), YELLOW, Storage.of(spark))


def stream_dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest yellow files as a stream, keeping the first copy of each record."""
    return feeds_stream.ingest(spark, _feed_files(folder, YELLOW), YELLOW, Storage.of(spark), dedupe_key="trip_id")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of yellow pickups per one-hour window."""
    def prepare(raw: DataFrame) -> DataFrame:
        return to_bronze(raw, YELLOW).where(F.col("pickup_datetime").isNotNull())

    counts = feeds_stream.running_counts(
        spark, _feed_files(folder, YELLOW), "yellow_hourly", prepare,
        [F.window("pickup_datetime", "1 hour").alias("w")], "rides", Storage.of(spark),
    )
    return counts.select(F.col("w.start").alias("window_start"), "rides")


def stream_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of yellow pickups per pickup zone, no cleaning applied."""
    def prepare(raw: DataFrame) -> DataFrame:
        return raw.select(to_int(F.col("pickup_location_id")).alias("location_id"))

    return feeds_stream.running_counts(
        spark, _feed_files(folder, YELLOW), "yellow_zones", prepare, [F.col("location_id")], "rides", Storage.of(spark)
    )


def stream_fhv_base_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of for-hire dispatches per normalised base."""
    def prepare(raw: DataFrame) -> DataFrame:
        return raw.select(normalize_base(F.col("dispatching_base_num")).alias("base"))

    return feeds_stream.running_counts(
        spark, _feed_files(folder, FHV), "fhv_bases", prepare, [F.col("base")], "trips", Storage.of(spark)
    )


# -- graph, models and forecasts ------------------------------------------------------


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank yellow zones by the stationary share of trips flowing into them."""
    trips = reports.with_zone_ids(FeedInputs(spark, folder).silver_trips(YELLOW))
    edges = (
        trips.where(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull())
        .groupBy(F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(edges).select(F.col("node").alias("location_id"), "rank")


def _model_trips(spark: SparkSession, folder: str) -> DataFrame:
    return FeedInputs(spark, folder).silver_trips(YELLOW).where(F.col("trip_id").isNotNull())


_TEST_START = "2019-01-01 00:00:00"
_TEST_END = "2020-01-01 00:00:00"


def _split(df: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    start = F.lit(_TEST_START).cast("timestamp_ntz")
    end = F.lit(_TEST_END).cast("timestamp_ntz")
    return df.where(F.col(ts) < start), df.where((F.col(ts) >= start) & (F.col(ts) < end))


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a yellow trip's total from distance, duration, time and codes.

    Trained on trips picked up before 2019 and scored on 2019 trips.
    """
    minutes = reports.duration_minutes("pickup_datetime", "dropoff_datetime")
    trips = (
        _model_trips(spark, folder)
        .where((F.col("total_amount") > 0) & (F.col("total_amount") < 1000))
        .where(F.col("trip_distance").isNotNull() & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
        .withColumn("duration", minutes)
        .where((F.col("duration") >= 0) & (F.col("duration") <= 360))
        .withColumns(
            {
                "rate": F.col("rate_code").cast("string"),
                "vendor": F.col("vendor_id").cast("string"),
                "zone": F.coalesce(F.col("pickup_location_id"), F.lit("none")),
                "hour": F.col("hour_of_day").cast("double"),
            }
        )
    )
    train, test = _split(trips, "pickup_datetime")
    scored = fit_predict_regression(
        train, test, ["trip_distance", "duration", "hour"], ["rate", "vendor", "pick_up_of_the_week", "zone"], "total_amount"
    )
    return scored.select("trip_id", F.col("total_amount").alias("actual"), F.col("prediction").alias("predicted"))


def tip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether a yellow trip is tipped; trained before 2019, scored on 2019."""
    trips = (
        _model_trips(spark, folder)
        .where(F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & F.col("pickup_datetime").isNotNull())
        .withColumns(
            {
                "tipped": F.col("tip_amount") > 0,
                "label": (F.col("tip_amount") > 0).cast("double"),
                "payment": F.upper(F.coalesce(F.col("payment_type"), F.lit("none"))),
                "vendor": F.col("vendor_id").cast("string"),
                "distance": F.coalesce(F.col("trip_distance"), F.lit(0.0)),
                "hour": F.col("hour_of_day").cast("double"),
            }
        )
    )
    train, test = _split(trips, "pickup_datetime")
    scored = fit_predict_classifier(train, test, ["fare_amount", "distance", "hour"], ["payment", "vendor", "pick_up_of_the_week"], "label")
    return scored.select("trip_id", "tipped", F.col("p1").alias("probability"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly yellow pickups per borough for the last well-filled month.

    The month forecast is the latest pickup month holding at least 1% of the
    trips; all earlier months are history. Each borough and hour of that month
    gets the median of the same weekday and hour, months weighing as many as
    they have trips: clock errors scatter single trips over many stray months,
    whose empty hours must not count like those of a full month.
    """
    inputs = FeedInputs(spark, folder)
    trips = reports.with_zone_ids(inputs.silver_trips(YELLOW)).where(F.col("pickup_datetime").isNotNull())
    zones = inputs.zones().select(F.col("LocationID").alias("pu_zone"), F.col("Borough").alias("borough"))
    ts = F.col("pickup_datetime")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    month = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # The feed is read once; everything below works on these small counts.
    path = f"{checkpoint_dir(spark)}/hourly-pickups-{uuid.uuid4().hex}"
    trips.join(zones, "pu_zone", "left").groupBy("borough", month.alias("month"), hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    ).write.parquet(path)
    hourly = spark.read.parquet(path)

    monthly = hourly.groupBy("month").agg(F.sum("n").alias("trips"))
    total = hourly.agg(F.sum("n")).scalar()
    target = monthly.where(F.col("trips") >= F.lit(0.01) * total).agg(F.max("month")).scalar()
    months = monthly.where(F.col("month") <= target).agg(F.collect_list(F.struct("month", "trips"))).scalar()
    hour = F.expr("INTERVAL 1 HOUR")
    next_month = F.add_months(F.col("m.month"), 1).cast("timestamp_ntz")
    # Every hour of every month as a row of 0 trips. Grouping adds the counts and keeps the NULL borough.
    empty = (
        hourly.where(F.col("month") < target)
        .select("borough")
        .distinct()
        .select("borough", F.explode(months).alias("m"))
        .select(
            "borough",
            F.col("m.month").alias("month"),
            F.explode(F.sequence(F.col("m.month"), next_month - hour, hour)).alias("hour_start"),
            F.lit(0).cast("long").alias("n"),
            F.col("m.trips").alias("trips"),
        )
    )
    counts = (
        empty.unionByName(hourly.withColumn("trips", F.lit(0).cast("long")))
        .groupBy("borough", "month", "hour_start")
        .agg(F.sum("n").alias("n"), F.max("trips").alias("trips"))
        .where("trips > 0")
    )
    forecast = seasonal_median_forecast(counts, ["borough"], F.col("month") < target, "trips")
    return forecast.select("borough", "hour_start", "predicted", F.col("n").alias("actual"))


# -- standalone layers and counts -------------------------------------------------


def rides_by_season(spark: SparkSession, folder: str, feed: str = "yellow") -> DataFrame:
    """Rows per season of one feed's silver table (``yellow`` or ``green``); NULL is a group."""
    spec = {"yellow": YELLOW, "green": GREEN}[feed]
    return aggregate.rides_by_season(FeedInputs(spark, folder).silver(spec)).withColumnRenamed("count", "rides")


def years_present(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup years of the silver green trips."""
    return aggregate.years_present(FeedInputs(spark, folder).silver(GREEN), GREEN)


def extract_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Type the zone lookup and publish it as a bronze table for zone reports to join."""
    zones = FeedInputs(spark, folder).zones().select("LocationID", "Borough", "Zone", "service_zone")
    write_layer(spark, Storage.of(spark), YELLOW.bronze_ns, {"zone_ref": zones})
    return read_table(spark, f"{YELLOW.bronze_ns}.zone_ref")


def fhv_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and label the for-hire trips and publish them as the silver for-hire table.

    Kept are trips that end after they begin, between zones that the zone lookup
    lists in a known borough.
    """
    inputs, storage = FeedInputs(spark, folder), Storage.of(spark)
    known = inputs.zones().where(F.col("Borough") != "Unknown")
    trips = inputs.fhv_bronze().where(F.col("dropOff_datetime") > F.col("pickup_datetime"))
    columns = trips.columns
    for zone in ("PUlocationID", "DOlocationID"):
        trips = trips.join(known.select(F.col("LocationID").alias(zone)), zone, "left_semi")
    bases = {name: F.nullif(normalize_base(name), F.lit("")) for name in ("dispatching_base_num", "Affiliated_base_number")}
    silver = add_calendar(trips.select(*columns).withColumns(bases), "pickup_datetime", "dropOff_datetime")
    write_layer(spark, storage, FHV.silver_ns, {FHV.silver_table: silver}, replace=True)
    return read_table(spark, FHV.silver_name)


PAID_TRIPS = "select * from clean_yellow_df where total_amount > 0 and total_amount < 1000"


def sql_on_stored_trips(spark: SparkSession, folder: str, text: str = PAID_TRIPS, **results: DataFrame) -> DataFrame:
    """Rows that an analyst's SQL text selects from stored tables and named intermediate results.

    ``clean_yellow_df`` stands for the bronze yellow trips with two to five
    passengers over 1 to 1000 miles; ``results`` adds further names. Stored tables
    stay as they are; only a missing bronze table of the folder is published first.
    """
    trips = pipeline.stored_bronze(spark, folder, YELLOW, Storage.of(spark))
    clean = trips.where("passenger_count > 1 and passenger_count < 6 and trip_distance between 1 and 1000")
    return sql_once(spark, text, **{"clean_yellow_df": clean, **results})


def load_new_yellow_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the silver yellow table kept by file up to date with the files that have landed since the last run."""
    inputs = FeedInputs(spark, folder)
    incremental.load_new_files(inputs.raw_feed(YELLOW), inputs.lookups(YELLOW), YELLOW, Storage.of(spark))
    return incremental.silver_rows(spark, YELLOW)


def recover_old_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Add the trips of older files, which write their codes as letters, to the stored silver yellow table.

    Returns the recovered trips. Those that the table holds already are not added
    again. If the table does not come from this folder, it is published first.
    """
    inputs = FeedInputs(spark, folder)
    if table_property(spark, YELLOW.silver_name, pipeline.SOURCE) != folder:
        transform_yellow(spark, folder)
    bronze = to_bronze(old_codes.translated(old_codes.lost_trips(inputs.raw_feed(YELLOW))), YELLOW)
    recovered = refine_trips(bronze, inputs.lookups(YELLOW), YELLOW)
    stored = read_table(spark, YELLOW.silver_name)
    new = recovered.join(stored.select("trip_id"), "trip_id", "left_anti")
    new.select(*stored.columns).write.insertInto(YELLOW.silver_name)
    return recovered


# -- stored summaries ---------------------------------------------------------------


def publish_trip_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Store both taxi feeds summed up by date, hour, payment and rate, so that reports need not read single trips."""
    write_layer(spark, Storage.of(spark), summaries.NAMESPACE, {"trip_mart": summaries.trip_mart(_trips(FeedInputs(spark, folder)))})
    return read_table(spark, f"{summaries.NAMESPACE}.trip_mart")


def publish_public_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store yellow trips for the public, in groups large enough that nobody's trip can be singled out."""
    inputs = FeedInputs(spark, folder)
    # All levels build on these counts, so the feed is read once.
    path = f"{checkpoint_dir(spark)}/hourly-flows-{uuid.uuid4().hex}"
    summaries.hourly_flows(_zone_trips(inputs), inputs.zones()).write.parquet(path)
    groups = summaries.public_groups(spark.read.parquet(path))
    write_layer(spark, Storage.of(spark), summaries.NAMESPACE, {"public_trips": groups})
    discard(spark, path)
    return read_table(spark, f"{summaries.NAMESPACE}.public_trips")


# -- taxis in time and place --------------------------------------------------------


def fleet_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of taxis of each feed on a trip at the same moment of each day."""
    inputs = FeedInputs(spark, folder)
    trips = [movements.timed_trips(inputs.bronze(s), s).withColumn("feed", F.lit(s.name)) for s in (YELLOW, GREEN)]
    return movements.fleet_in_use(reports.union_all(trips))


def since_last_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """For each yellow pickup, how long ago a yellow taxi last became free in the same zone."""
    inputs = FeedInputs(spark, folder)
    trips = movements.timed_trips(
        inputs.bronze(YELLOW), YELLOW, to_int(YELLOW.pickup_zone).alias("pu_zone"), to_int(YELLOW.dropoff_zone).alias("do_zone")
    )
    return movements.since_last_dropoff(trips, movements.known_zones(inputs.zones()))


def locate_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Zones of green trips, which record only positions: those with the nearest centres of yellow pickups."""
    inputs = FeedInputs(spark, folder)
    centres = movements.zone_centres(inputs.bronze(YELLOW), movements.known_zones(inputs.zones()))
    return movements.locate_trips(inputs.bronze(GREEN), centres)


def link_double_records(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips recorded twice under different ids, as pairs of ids."""
    return movements.double_records(movements.positioned_records(FeedInputs(spark, folder).bronze(YELLOW)))


def fastest_zone_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest way from each taxi zone to every other, changing zones where that beats the usual direct trip."""
    inputs = FeedInputs(spark, folder)
    trips = movements.timed_trips(
        inputs.bronze(YELLOW), YELLOW, to_int(YELLOW.pickup_zone).alias("pu_zone"), to_int(YELLOW.dropoff_zone).alias("do_zone")
    )
    return movements.fastest_routes(trips, movements.known_zones(inputs.zones()))


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a zone's yellow or for-hire pickups changed for good."""
    inputs = FeedInputs(spark, folder)
    yellow = movements.pickups_by_file(inputs.bronze(YELLOW), YELLOW, to_int(YELLOW.pickup_zone))
    fhv = movements.pickups_by_file(inputs.fhv_bronze(), FHV, F.col("PUlocationID"))
    return movements.demand_shifts(yellow.unionByName(fhv))
