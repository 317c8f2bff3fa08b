"""Time conversions.  All instants are read and bucketed in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store times are 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction.
STORE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000.0))
    # Null, not an error, for what a timestamp cannot hold.
    return F.timestamp_micros(micros.try_cast("long"))


def minute_index(ts: Column, origin: str) -> Column:
    """Whole minutes from ``origin`` (a UTC time text) to ``ts``, floored."""
    delta = F.unix_micros(ts) - F.unix_micros(F.to_timestamp(F.lit(origin)))
    return F.floor(delta / F.lit(60_000_000)).cast("long")


def minute_end(origin: str, index: Column) -> Column:
    """End of minute number ``index`` counted from ``origin``."""
    start = F.unix_micros(F.to_timestamp(F.lit(origin)))
    return F.timestamp_micros(start + (index + 1) * F.lit(60_000_000))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def parse_store_time(text: Column) -> Column:
    """Parse a stored 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' text as a UTC time."""
    ok = text.rlike(STORE_TIME_TEXT)
    return F.when(ok, F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z")))


def format_store_time(ts: Column) -> Column:
    """A time as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def utc_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day and hour of ``ts`` in UTC, as integers."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }
