"""Epoch-second parsing and UTC display, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_ONLY = r"\A[0-9]*\z"
EPOCH_SECONDS = r"\A([0-9]+)(\.[0-9]+)?\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Largest epoch second that still prints as a four-digit year.
_MAX_SECONDS = 253402300799


def digits_only(text: Column) -> Column:
    """True for a string of ASCII digits, possibly empty; False for NULL."""
    return F.coalesce(text.rlike(DIGITS_ONLY), F.lit(False))


def digit_label(text: Column) -> Column:
    """A digits-only creation time as BIGINT; NULL when empty."""
    return F.when(text != "", text.try_cast("bigint"))


def epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds from '1516913152' or '1516913152.0'; NULL for anything else."""
    return F.when(text.rlike(EPOCH_SECONDS), F.regexp_extract(text, EPOCH_SECONDS, 1).try_cast("bigint"))


def decimal_seconds(text: Column) -> Column:
    """A decimal number of seconds truncated toward zero; NULL when not a number."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,9)").try_cast("bigint"))


def utc_text(seconds: Column) -> Column:
    """Epoch seconds printed in UTC as 'yyyy-MM-dd HH:mm:ss'."""
    in_range = (seconds >= -62135596800) & (seconds <= _MAX_SECONDS)
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.timestamp_seconds(seconds).cast("timestamp_ntz"))
    return F.when(in_range, F.date_format(wall, DISPLAY_FORMAT))


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds; NULL beyond the range of dates."""
    days = F.floor(seconds / 86400)
    return F.when(seconds.between(-62135596800, _MAX_SECONDS), F.date_from_unix_date(days.try_cast("int")))


def ts_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, truncated toward negative infinity."""
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("bigint")
