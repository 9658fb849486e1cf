"""Feed pipelines: raw files to stored bronze and silver tables and counts.

``FeedInputs`` builds each layer lazily from the raw tables, for jobs that
only need a derived DataFrame. ``run_feed`` publishes the layers: every stage
reads the stored output of the stage before it and overwrites its own
tables, so a run can be repeated, or restarted from any stage, with the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import aggregate, extract, transform
from ridelake.plans.feeds import FHV, GREEN, YELLOW, FeedSpec
from ridelake.sources.catalog import (
    Storage,
    ensure_namespace,
    read_table,
    replace_table,
    set_property,
    table_property,
    write_layer,
    write_table,
)
from ridelake.sources.files import RawTables

STAGES = ("lookups", "bronze", "silver", "report")
#: Table property with the landing folder that a table was made from.
SOURCE = "ridelake.source"


class FeedInputs:
    """Lazily derived layers of every feed, read from one raw folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = RawTables(spark, folder)

    def table(self, name: str) -> DataFrame:
        return self.raw.table(name)

    def raw_feed(self, spec: FeedSpec) -> DataFrame:
        return self.raw.feed(spec.raw_table)

    def bronze(self, spec: FeedSpec) -> DataFrame:
        return extract.to_bronze(self.raw.feed(spec.raw_table), spec)

    def lookups(self, spec: FeedSpec) -> extract.Lookups:
        return extract.bronze_lookups(self.raw.table("payment_types"), self.raw.table("rate_codes"), spec)

    # Landed lookups are files, so the planner sees their size and broadcasts
    # them under its threshold; no explicit hint or counting job is needed.
    # Set these to True only for lookups whose size has been proven small.
    small_lookups: bool | None = None
    small_zones: bool | None = None

    def zones(self) -> DataFrame:
        return extract.typed_zones(self.raw.table("taxi_zones"))

    def silver(self, spec: FeedSpec, **options) -> DataFrame:
        return transform.refine(self.bronze(spec), self.lookups(spec), spec, small_lookups=self.small_lookups, **options)

    def silver_trips(self, spec: FeedSpec) -> DataFrame:
        return transform.refine_trips(self.bronze(spec), self.lookups(spec), spec, small_lookups=self.small_lookups)

    def stages(self, spec: FeedSpec) -> DataFrame:
        return transform.annotate_stages(self.bronze(spec), self.lookups(spec), spec, small_lookups=self.small_lookups)

    def fhv_bronze(self) -> DataFrame:
        return self.bronze(FHV)


def publish_lookups(spark: SparkSession, inputs: FeedInputs, spec: FeedSpec, storage: Storage) -> dict[str, str]:
    """Type both lookups of a feed and store them in its bronze layer.

    The zone lookup is not stored; zone reports type it where they join it
    (``FeedInputs.zones``).
    """
    lk = inputs.lookups(spec)
    return write_layer(
        spark,
        storage,
        spec.bronze_ns,
        {"payment_ref": lk.payment, "rate_code_ref": lk.rate},
    )


def publish_bronze(spark: SparkSession, inputs: FeedInputs, spec: FeedSpec, storage: Storage) -> str:
    """Type the raw feed and store it as the bronze trip table, which notes the folder it comes from."""
    ensure_namespace(spark, storage, spec.bronze_ns)
    location = write_table(inputs.bronze(spec), spec.bronze_name, storage)
    set_property(spark, spec.bronze_name, SOURCE, inputs.raw.folder)
    return location


def stored_bronze(spark: SparkSession, folder: str, spec: FeedSpec, storage: Storage) -> DataFrame:
    """The bronze trip table as stored; it is published only if there is none of this folder yet."""
    if table_property(spark, spec.bronze_name, SOURCE) != folder:
        publish_bronze(spark, FeedInputs(spark, folder), spec, storage)
    return read_table(spark, spec.bronze_name)


def stored_lookups(spark: SparkSession, spec: FeedSpec) -> extract.Lookups:
    names = spec.lookup_names
    return extract.Lookups(
        read_table(spark, names["payment"]),
        read_table(spark, names["rate"]),
        ("payment_type", "payment_desc"),
        (spec.rate_lookup_key, spec.rate_lookup_desc),
    )


def publish_silver(spark: SparkSession, spec: FeedSpec, storage: Storage) -> str:
    """Refine the stored bronze table into the silver table, replacing it."""
    bronze = read_table(spark, spec.bronze_name)
    silver = transform.refine(bronze, stored_lookups(spark, spec), spec)
    ensure_namespace(spark, storage, spec.silver_ns)
    return replace_table(silver, spec.silver_name, storage)


def run_feed(spark: SparkSession, folder: str, spec: FeedSpec, storage: Storage | None = None, start: str = "lookups") -> DataFrame:
    """Run a feed from raw files to stored tables and return its ride counts.

    ``start`` names the first stage to run; earlier stages' stored tables are
    reused, which is how an interrupted run is resumed.
    """
    storage = storage or Storage.of(spark)
    inputs = FeedInputs(spark, folder)
    todo = STAGES[STAGES.index(start):]
    if "lookups" in todo:
        publish_lookups(spark, inputs, spec, storage)
    if "bronze" in todo:
        publish_bronze(spark, inputs, spec, storage)
    if "silver" in todo:
        publish_silver(spark, spec, storage)
    return aggregate.ride_counts(read_table(spark, spec.silver_name), spec)


__all__ = [
    "FeedInputs",
    "GREEN",
    "YELLOW",
    "publish_bronze",
    "publish_lookups",
    "publish_silver",
    "run_feed",
]
