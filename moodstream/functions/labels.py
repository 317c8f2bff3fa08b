"""Display labels for dashboard rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_label(ts: Column) -> Column:
    """'HH:mm' of a time in UTC."""
    return F.date_format(ts, "HH:mm")


def two_decimals(value: Column) -> Column:
    """Round to 9 decimals, then to 2 with halves away from zero, as text.

    The double is read as its shortest decimal text (0.145 stays 0.145
    rather than the binary value just below it), so 0.145 prints as
    '0.15'.  A result of zero prints '0.00'; values too large for a
    decimal fall back to the double's own two-decimal form.
    """
    exact = value.try_cast("decimal(38,9)")
    rounded = F.round(exact, 2).cast("decimal(38,2)")
    text = F.when(rounded == 0, F.lit("0.00")).otherwise(rounded.cast("string"))
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        exact.isNotNull(), text).otherwise(F.format_string("%.2f", value))
