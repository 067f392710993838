"""Epoch, ISO-text and timestamp conversions that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of times in the health system: milliseconds, no zone.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to a zone-less timestamp read as UTC; 0 is 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", F.col(c) if isinstance(c, str) else c, _epoch())


def parse_ts(c) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss.SSS`` to a zone-less timestamp; null when malformed."""
    c = F.col(c) if isinstance(c, str) else c
    instant = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(ISO_FORMAT + "X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def format_ts(c) -> Column:
    """A zone-less timestamp as ISO text with three fraction digits and no zone."""
    c = F.col(c) if isinstance(c, str) else c
    millis = (F.floor(F.date_part(F.lit("SECOND"), c) * 1000) % 1000).cast("int")
    text = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%03d", F.year(c), F.month(c),
                           F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), millis)
    return F.when(c.isNotNull(), text)


def period_of(date_col) -> Column:
    """The monthly period ``yyyyMM`` of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.format_string("%04d%02d", F.year(d), F.month(d))
