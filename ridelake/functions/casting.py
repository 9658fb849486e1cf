"""Lenient typing of raw feed text.

Raw feeds arrive as text with blanks, stray spaces, fractions in integer
columns and letter codes in numeric ones. Spark's ANSI casts raise on such
values; the functions here instead turn anything that is not a clean value
into NULL, so a bad field never stops a load and never drops its row.

All of them are built-in expressions (character maps, one regular
expression and ``try_cast``), so they stay inside whole-stage code
generation. Typing is most of the CPU cost of loading a feed, so the checks
avoid regular expressions where a character map says the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, NumericType, StringType, TimestampNTZType

# Optional sign and digits, then an optional fraction that is dropped.
INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# Characters plain decimal text may hold: digits, sign, point, white space.
# Anything else (exponents, NaN, Infinity, hex, type suffixes) is rejected
# before the cast; the cast itself rejects a bad arrangement such as '1.2.3'.
DECIMAL_CHARS = "0123456789.+- \t\n\r\f"
# Date and time with a space or a 'T' between them, whole seconds, written
# with every digit replaced by '0'.
TIMESTAMP_SHAPES = ("0000-00-00 00:00:00", "0000-00-00T00:00:00")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty field becomes NULL; every other value is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def to_int(c: Column | str, source_type: DataType | None = None) -> Column:
    """Integer from text: trimmed optional sign and digits, fraction truncated.

    Anything else (letters, blanks, values beyond the int range) is NULL.
    Columns that are already numeric are converted with ``try_cast``.
    """
    c = _col(c)
    if isinstance(source_type, IntegerType):
        # Already typed: no cast, so range filters still reach the Parquet scan.
        return c
    if source_type is not None and not isinstance(source_type, StringType):
        return c.try_cast("int")
    digits = F.regexp_extract(c, INT_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def to_double(c: Column | str, source_type: DataType | None = None) -> Column:
    """Double from plain decimal text; any other text is NULL."""
    c = _col(c)
    if isinstance(source_type, DoubleType):
        return c
    if source_type is not None and isinstance(source_type, NumericType):
        return c.try_cast("double")
    only_decimal_chars = F.length(F.translate(c, DECIMAL_CHARS, "")) == 0
    return F.when(only_decimal_chars, c.try_cast("double"))


def to_timestamp(c: Column | str, source_type: DataType | None = None) -> Column:
    """Wall-clock timestamp from 'yyyy-MM-dd HH:mm:ss' (or with a 'T').

    The result is ``timestamp_ntz`` so it reads the same in every session time
    zone. Other layouts and impossible dates are NULL.
    """
    c = _col(c)
    if isinstance(source_type, TimestampNTZType):
        return c
    if source_type is not None and not isinstance(source_type, StringType):
        return c.try_cast("timestamp_ntz")
    shape = F.translate(c, "0123456789", "0000000000")
    text = F.translate(c, "T", " ")
    return F.when(shape.isin(*TIMESTAMP_SHAPES), text.try_cast("timestamp_ntz"))


def to_text(c: Column | str) -> Column:
    """Decimal text of a code; NULL stays NULL."""
    return _col(c).cast("string")


def normalize_base(c: Column | str) -> Column:
    """Base licence compared without case or surrounding white space."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
