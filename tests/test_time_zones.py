"""Times are wall-clock values: results do not depend on the session time zone."""

import pytest

from ridelake.plans import jobs
from tests.helpers import data_dir


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_forecast_hours_stay_wall_clock(new_york):
    df = jobs.demand_forecast(new_york, data_dir("sf0.01"))
    assert dict(df.dtypes)["hour_start"] == "timestamp_ntz"
    hours = df.select("hour_start").distinct().count()
    assert hours in (24 * 28, 24 * 29, 24 * 30, 24 * 31)
