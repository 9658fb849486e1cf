"""Extract: raw feeds and lookups to typed bronze tables.

No row is removed here. Each raw column named in the feed's typing is
converted in place with a lenient cast (bad text becomes NULL); columns the
spec does not name pass through unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from ridelake.functions.casting import blank_to_null, to_double, to_int, to_text, to_timestamp
from ridelake.plans.feeds import CODE_TEXT, DOUBLE, INT, KEEP, TEXT, TIME, FeedSpec
from ridelake.sources.files import read_csv

# Characters that cannot appear in a stored column name; each becomes '_'.
UNSAFE_NAME_CHARS = r"[ ,;{}()\n\t=]"


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each unsafe character of every column name with '_'.

    Nothing else changes: no trimming, no case change. Two names that would
    become equal (ignoring case) raise instead of silently colliding.
    """
    names = [re.sub(UNSAFE_NAME_CHARS, "_", c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both become {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def typed(c: Column, kind: str, source_type: DataType) -> Column:
    """Convert one raw column to its bronze type."""
    if kind == INT:
        return to_int(c, source_type)
    if kind == DOUBLE:
        return to_double(c, source_type)
    if kind == TIME:
        return to_timestamp(c, source_type)
    if kind == TEXT:
        return blank_to_null(c) if isinstance(source_type, StringType) else c.cast("string")
    if kind == CODE_TEXT:
        return to_text(to_int(c, source_type))
    if kind == KEEP:
        return c
    raise ValueError(f"unknown typing kind {kind!r}")


def conform(df: DataFrame, typing: dict[str, str] | tuple[tuple[str, str], ...]) -> DataFrame:
    """Type the named columns in place, matching names without case.

    One projection does all conversions, so the plan stays a single Project.
    The stored spelling is the one given in ``typing``.
    """
    wanted = {name.lower(): (name, kind) for name, kind in dict(typing).items()}
    cols = []
    for field in df.schema.fields:
        hit = wanted.get(field.name.lower())
        if hit is None:
            cols.append(F.col(f"`{field.name}`"))
        else:
            name, kind = hit
            cols.append(typed(F.col(f"`{field.name}`"), kind, field.dataType).alias(name))
    return df.select(*cols)


def to_bronze(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw feed rows to bronze rows: safe names, then typed columns."""
    if spec.sanitize_names:
        raw = sanitize_names(raw)
    return conform(raw, spec.typing)


@dataclass(frozen=True)
class Lookups:
    """Typed lookups of one feed: payment (key, desc) and rate (key, desc)."""

    payment: DataFrame
    rate: DataFrame
    payment_cols: tuple[str, str] = ("payment_type", "payment_desc")
    rate_cols: tuple[str, str] = ("rate_code_id", "rate_code_desc")


def bronze_lookups(payment_raw: DataFrame, rate_raw: DataFrame, spec: FeedSpec) -> Lookups:
    """Type the payment and rate lookups for one feed.

    Keys become ints by the lenient rule; descriptions are kept byte for
    byte. Yellow stores the rate columns as rate_code_id/rate_code_desc,
    green keeps RateCodeID/RateCodeDesc. Repeated keys are kept.
    """
    pay_key, pay_desc = payment_raw.columns[:2]
    payment = payment_raw.select(
        to_int(F.col(pay_key), payment_raw.schema[pay_key].dataType).alias("payment_type"),
        F.col(pay_desc).alias("payment_desc"),
    )
    rate_key, rate_desc = rate_raw.columns[:2]
    rate = rate_raw.select(
        to_int(F.col(rate_key), rate_raw.schema[rate_key].dataType).alias(spec.rate_lookup_key),
        F.col(rate_desc).alias(spec.rate_lookup_desc),
    )
    return Lookups(payment, rate, ("payment_type", "payment_desc"), (spec.rate_lookup_key, spec.rate_lookup_desc))


def typed_zones(zones_raw: DataFrame) -> DataFrame:
    """Zone lookup with LocationID as int; other columns unchanged."""
    return zones_raw.withColumn("LocationID", to_int(F.col("LocationID"), zones_raw.schema["LocationID"].dataType))


def lookup_rows(lookups: Lookups, feed: str) -> DataFrame:
    """Both lookups of a feed as (feed, lookup, code, description) rows."""
    pk, pd_ = lookups.payment_cols
    rk, rd = lookups.rate_cols
    pay = lookups.payment.select(
        F.lit(feed).alias("feed"), F.lit("payment").alias("lookup"),
        F.col(pk).alias("code"), F.col(pd_).alias("description"),
    )
    rate = lookups.rate.select(
        F.lit(feed).alias("feed"), F.lit("rate").alias("lookup"),
        F.col(rk).alias("code"), F.col(rd).alias("description"),
    )
    return pay.unionByName(rate)


def bronze_from_csv(
    spark: SparkSession, path: str, spec: FeedSpec, infer: bool = False, check_headers: bool = False, line_breaks: bool = False
) -> DataFrame:
    """Type a feed landed as headered CSV files into its bronze shape.

    Every field is read as text and typed by the feed's rules; ``trip_id`` becomes
    a bigint. With ``infer``, for feeds whose rules expect typed columns, a first
    pass finds each column's type from its fields in all files; times are wall-clock
    times. Files are mapped to the header by position unless ``check_headers`` asks
    Spark to verify each file's header against the first one.
    """
    schema = None
    if infer:
        inferred = read_csv(spark, path, infer=True, check_headers=check_headers, line_breaks=line_breaks).schema
        times = (DateType, TimestampType)
        schema = StructType([StructField(f.name, TimestampNTZType() if isinstance(f.dataType, times) else f.dataType) for f in inferred])
    raw = read_csv(spark, path, check_headers=check_headers, schema=schema, line_breaks=line_breaks)
    return to_bronze(raw, spec).withColumn("trip_id", F.col("trip_id").try_cast("bigint"))
