"""Calendar labels derived from pickup and drop-off times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hours before this one are labelled 'peak', the rest 'non-peak'.
PEAK_BEFORE_HOUR = 19
# Months in this inclusive range are 'Summer', the rest 'Winter'.
SUMMER_MONTHS = (5, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts: Column | str) -> Column:
    """Three-letter weekday, 'Mon' to 'Sun'."""
    return F.date_format(_col(ts), "E")


def peak_label(hour: Column | str, before: int = PEAK_BEFORE_HOUR) -> Column:
    """'peak' for hours before ``before``; a NULL hour is 'non-peak'."""
    return F.when(_col(hour) < before, F.lit("peak")).otherwise(F.lit("non-peak"))


def season_label(month: Column | str, summer: tuple[int, int] = SUMMER_MONTHS) -> Column:
    """'Summer' for months in ``summer`` (inclusive); a NULL month is 'Winter'."""
    lo, hi = summer
    return F.when(_col(month).between(lo, hi), F.lit("Summer")).otherwise(F.lit("Winter"))


def month_text(ts: Column | str) -> Column:
    """Calendar month of a time as 'yyyy-MM' text."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_range(ts: Column | str, year: int) -> Column:
    """True when ``ts`` falls in calendar ``year``.

    Written as a half-open range on the raw column rather than ``year(ts) =``
    so the bounds reach a Parquet scan as pushed filters.
    """
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    c = _col(ts)
    return (c >= start) & (c < end)


def add_calendar(
    df: DataFrame,
    pickup: str,
    dropoff: str,
    peak_before: int = PEAK_BEFORE_HOUR,
    summer: tuple[int, int] = SUMMER_MONTHS,
) -> DataFrame:
    """Append the six calendar columns, in their published order.

    Only the drop-off weekday uses the drop-off time; the rest come from the
    pickup. A NULL pickup gives NULL weekday, hour and month, 'non-peak' and
    'Winter'.
    """
    hour = F.hour(F.col(pickup))
    month = F.month(F.col(pickup))
    return df.withColumns(
        {
            "pick_up_of_the_week": weekday_name(pickup),
            "drop_off_day_of_the_week": weekday_name(dropoff),
            "hour_of_day": hour,
            "peak_non_peak": peak_label(hour, peak_before),
            "month_of_year": month,
            "season": season_label(month, summer),
        }
    )
