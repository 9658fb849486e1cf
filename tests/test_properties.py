"""Property tests over generated rows."""

import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import to_int
from ridelake.operators.joins import full_lookup
from ridelake.plans.extract import sanitize_names
from ridelake.plans.feeds import GREEN
from ridelake.plans.quality import cleaning_funnel

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

trip_keys = st.one_of(st.none(), st.sampled_from(["1", "2", "01", " 3 ", "9", "abc", ""]))
lookup_keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))


@SETTINGS
@given(
    trips=st.lists(trip_keys, max_size=12),
    dim=st.lists(st.tuples(lookup_keys, st.sampled_from(["a", "b", "c "])), max_size=6),
)
def test_full_lookup_equals_plain_full_join(spark, trips, dim):
    t = spark.createDataFrame([(i, k) for i, k in enumerate(trips)], "trip_id int, payment_type string")
    d = spark.createDataFrame(dim, "_k int, payment_desc string")
    got = full_lookup(t, d, to_int(F.col("payment_type")), "_k", "payment_type", ["payment_type", "trip_id", "payment_desc"], small=True)
    plain = (
        t.withColumn("_p", to_int(F.col("payment_type")))
        .join(d, F.col("_p") == F.col("_k"), "full")
        .select(
            F.when(F.col("trip_id").isNull(), F.col("_k").cast("string")).otherwise(F.col("payment_type")).alias("payment_type"),
            "trip_id",
            "payment_desc",
        )
    )
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 8)),
            st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 1200)),
            st.one_of(st.none(), st.floats(-10, 1100)),
            st.one_of(st.none(), st.sampled_from(["1", "2"])),
            st.one_of(st.none(), st.integers(1, 2)),
        ),
        max_size=20,
    )
)
def test_funnel_never_rises(spark, rows):
    df = spark.createDataFrame(rows, "Passenger_count int, Trip_distance double, Total_amount double, Payment_type string, Trip_type int")
    got = sorted((r.step_no, r.rows) for r in cleaning_funnel(df, GREEN).collect())
    counts = [n for _, n in got]
    assert counts[0] == len(rows)
    assert all(a >= b for a, b in zip(counts, counts[1:]))


names = st.text(alphabet=string.ascii_letters + " ,;{}()=\t\n_", min_size=1, max_size=8)


@SETTINGS
@given(cols=st.lists(names, min_size=1, max_size=4, unique_by=lambda s: s.lower()))
def test_sanitize_names_is_idempotent(spark, cols):
    df = spark.createDataFrame([tuple(range(len(cols)))], ", ".join(f"`{c}` int" for c in cols))
    try:
        once = sanitize_names(df)
    except ValueError:
        pytest.skip("two names collide after sanitising")
    assert sanitize_names(once).columns == once.columns
    assert all(not set(c) & set(" ,;{}()=\t\n") for c in once.columns)
