"""Date and time column expressions that never depend on the session time zone.

Spark renders TIMESTAMP values in the session zone, so every conversion here goes through
epoch arithmetic on zone-less TIMESTAMP_NTZ values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less date-time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Accepted shapes of the producer's creation-time text: a space or a 'T' between date and time.
CREATION_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ssX", "yyyy-MM-dd'T'HH:mm:ssX")


def epoch_to_local(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Epoch seconds shifted by a UTC offset, as the zone-less city-local date-time.

    64-bit arithmetic; 1704304307 with offset 25200 gives 2024-01-04 00:51:47.
    A null input gives null.
    """
    return F.timestamp_add("SECOND", epoch_seconds.cast("long") + offset_seconds.cast("long"), epoch_ntz())


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ (microseconds kept)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def utc_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, the fraction of a second dropped, not rounded."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)


def day_first_stamp(ts: Column) -> Column:
    """An instant in UTC as the 14-digit day-first stamp ddMMyyyyHHmmss.

    The stamp does not sort in time order.
    """
    text = utc_text(ts)
    return F.concat(
        F.substring(text, 9, 2),
        F.substring(text, 6, 2),
        F.substring(text, 1, 4),
        F.substring(text, 12, 2),
        F.substring(text, 15, 2),
        F.substring(text, 18, 2),
    )


def parse_utc_time_text(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' (space or 'T') as a UTC instant; impossible dates give null."""
    zoned = F.concat(text, F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(zoned, F.lit(fmt)) for fmt in CREATION_TIME_FORMATS])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def whole_seconds(ts: Column) -> Column:
    """An instant cut (not rounded) to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))
