"""Helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TYPE = "timestamp_ntz"
SECONDS_PER_MINUTE = 60

# Precedes every timestamp in the data, so truncating an offset from it always rounds down.
_ORIGIN_SQL = "timestamp_ntz'0001-01-01'"


def timestamp_literal(value: str | date) -> Column:
    """Create a timestamp literal from an ISO string, a date or a naive datetime."""
    return F.lit(str(value)).cast(TIMESTAMP_TYPE)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from `start_col` to `end_col`, truncated to an integer."""
    return F.expr(f"bigint({end_col} - {start_col})")


def add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp + F.expr(f"interval {seconds} seconds")


def period_index(timestamp_col: str, period_seconds: int) -> Column:
    """Return the sequential index of the timestamp's fixed-length period, aligned to midnight."""
    return F.expr(f"bigint({timestamp_col} - {_ORIGIN_SQL}) div {period_seconds}")


def period_start(timestamp_col: str, period_seconds: int) -> Column:
    offset_sql = f"bigint({timestamp_col} - {_ORIGIN_SQL}) div {period_seconds} * {period_seconds}"
    return F.expr(f"{_ORIGIN_SQL} + cast({offset_sql} as interval second)")


def truncate_to_second(timestamp_col: str) -> Column:
    """Drop fractional seconds without rounding."""
    return period_start(timestamp_col, 1)


def month_start(timestamp_col: str) -> Column:
    return F.expr(f"trunc(date({timestamp_col}), 'month')")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return F.substring_index(timestamp.cast(TIMESTAMP_TYPE).cast("string"), ".", 1)


def format_time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as `HH:mm:ss`."""
    return F.substring_index(format_timestamp(timestamp), " ", -1)
