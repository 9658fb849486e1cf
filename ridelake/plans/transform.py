"""Transform: bronze trips to the silver table.

Cleaning rules filter the trips, calendar labels are appended, and the rate
and payment descriptions are joined on. The payment join is a full outer
join: payment codes that no kept trip used appear as extra rows whose trip
columns are all NULL. Those are the only silver rows with a NULL trip_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import add_calendar
from ridelake.functions.casting import to_int
from ridelake.operators.filters import Rule, all_present, apply_rules, in_range, passes_all
from ridelake.operators.joins import full_lookup
from ridelake.plans.extract import Lookups
from ridelake.plans.feeds import FeedSpec

CALENDAR_COLUMNS = [
    "pick_up_of_the_week",
    "drop_off_day_of_the_week",
    "hour_of_day",
    "peak_non_peak",
    "month_of_year",
    "season",
]
_RATE_KEY = "_rate_key"
_PAY_KEY = "_pay_key"


def clean_rules(spec: FeedSpec) -> list[Rule]:
    """The feed's cleaning rules, in the order they are applied."""
    rules = []
    for step, rng in (("passengers", spec.passengers), ("distance", spec.distance), ("amount", spec.amount)):
        if rng is not None:
            rules.append(Rule(step, in_range(rng.column, rng.lo, rng.hi, rng.closed)))
    if spec.required:
        rules.append(Rule("required", all_present(*spec.required)))
    return rules


def silver_columns(bronze_columns: list[str], spec: FeedSpec) -> list[str]:
    """Published column order: payment key first, bronze rest, labels, lookups."""
    skip = {spec.payment_key, *spec.dropped}
    if not spec.keep_rate_keys:
        skip.add(spec.rate_key)
    body = [c for c in bronze_columns if c not in skip]
    rate = [spec.rate_lookup_key, spec.rate_lookup_desc] if spec.keep_rate_keys else [spec.rate_lookup_desc]
    return [spec.payment_key, *body, *CALENDAR_COLUMNS, *rate, spec.payment_desc]


def payment_key(spec: FeedSpec) -> Column:
    """The trip's payment text read as an int, for matching the lookup."""
    return to_int(F.col(spec.payment_key))


def _rate_joined(cleaned: DataFrame, lookups: Lookups, spec: FeedSpec, small: bool | None) -> DataFrame:
    rk, rd = lookups.rate_cols
    rate = lookups.rate.select(F.col(rk).alias(_RATE_KEY), F.col(rd).alias(spec.rate_lookup_desc))
    side = F.broadcast(rate) if small else rate
    out = cleaned.join(side, F.col(spec.rate_key) == F.col(_RATE_KEY), "left")
    if spec.keep_rate_keys:
        return out.withColumnRenamed(_RATE_KEY, spec.rate_lookup_key)
    return out.drop(_RATE_KEY, spec.rate_key)


def _payment_dim(lookups: Lookups, spec: FeedSpec) -> DataFrame:
    pk, pd_ = lookups.payment_cols
    return lookups.payment.select(F.col(pk).alias(_PAY_KEY), F.col(pd_).alias(spec.payment_desc))


def refine(
    bronze: DataFrame,
    lookups: Lookups,
    spec: FeedSpec,
    keep_unused_codes: bool = True,
    enforce_amount: bool = False,
    small_lookups: bool | None = None,
) -> DataFrame:
    """Bronze trips to silver rows.

    ``keep_unused_codes=False`` leaves out the lookup-only payment rows (a
    left join instead of a full one) - exactly the silver rows that are
    trips. ``enforce_amount`` adds the 0 < total < 1000 rule to a feed that
    does not apply it. ``small_lookups=True`` hints a broadcast of lookups
    whose size the caller has proven small; otherwise the planner decides
    from its size estimate (a file-backed lookup under
    ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one is
    shuffle-joined, and AQE re-checks at run time).
    """
    rules = clean_rules(spec)
    if enforce_amount and spec.amount is None:
        rules.insert(2, Rule("amount", in_range(spec.total, 0, 1000, closed=False)))
    cleaned = apply_rules(bronze, rules).drop(*spec.dropped)
    enriched = add_calendar(cleaned, spec.pickup, spec.dropoff)
    rated = _rate_joined(enriched, lookups, spec, small_lookups)
    order = silver_columns(bronze.columns, spec)
    return full_lookup(
        rated,
        _payment_dim(lookups, spec),
        trip_key=payment_key(spec),
        dim_key=_PAY_KEY,
        out_key=spec.payment_key,
        out_order=order,
        small=small_lookups,
        keep_unused=keep_unused_codes,
    )


def refine_trips(bronze: DataFrame, lookups: Lookups, spec: FeedSpec, small_lookups: bool | None = None) -> DataFrame:
    """Silver rows that are trips (non-NULL trip_id): no lookup-only rows.

    Reports over trips use this; it reads the feed once and shuffles nothing.
    """
    return refine(bronze, lookups, spec, keep_unused_codes=False, small_lookups=small_lookups)


def annotate_stages(bronze: DataFrame, lookups: Lookups, spec: FeedSpec, small_lookups: bool | None = None) -> DataFrame:
    """Bronze rows with what the transform will do to each of them.

    Adds ``kept`` (passes every cleaning rule), ``rate_rows`` (how many rows
    the row becomes after the rate join: the number of lookup rows with its
    key, at least 1), ``silver_rows`` (how many silver rows it becomes, also
    counting payment lookup rows that share its key) and ``pay_key`` (the
    payment lookup key it matches, or NULL). Counting over these columns
    gives stage sizes in a single pass, without materialising the joins. Multiplicities are aggregated from the
    lookups, so the broadcast sides are at most the lookups' size.
    """
    rk, _ = lookups.rate_cols
    mult = lookups.rate.where(F.col(rk).isNotNull()).groupBy(F.col(rk).alias(_RATE_KEY)).agg(
        F.count(F.lit(1)).alias("_rate_n")
    )
    pay = (
        lookups.payment.where(F.col(lookups.payment_cols[0]).isNotNull())
        .groupBy(F.col(lookups.payment_cols[0]).alias(_PAY_KEY))
        .agg(F.count(F.lit(1)).alias("_pay_n"))
    )
    mult_side = F.broadcast(mult) if small_lookups else mult
    pay_side = F.broadcast(pay) if small_lookups else pay
    rules = clean_rules(spec)
    out = (
        bronze.withColumn("kept", passes_all(rules))
        .withColumn("_pay_probe", payment_key(spec))
        .join(mult_side, F.col(spec.rate_key) == F.col(_RATE_KEY), "left")
        .join(pay_side, F.col("_pay_probe") == F.col(_PAY_KEY), "left")
        .withColumn("rate_rows", F.coalesce(F.col("_rate_n"), F.lit(1)).cast("long"))
        .withColumn("silver_rows", F.col("rate_rows") * F.coalesce(F.col("_pay_n"), F.lit(1)).cast("long"))
        .withColumnRenamed(_PAY_KEY, "pay_key")
        .drop(_RATE_KEY, "_rate_n", "_pay_n", "_pay_probe")
    )
    return out
