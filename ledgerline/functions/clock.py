"""Wall-clock time in a row's IANA time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIME_FORMAT = "MM/dd/yyyy HH:mm"


def local_time_text(utc_instant: Column, tz: Column) -> Column:
    """Format a zone-less UTC instant as local time in ``tz`` (daylight saving included)."""
    local = F.convert_timezone(F.lit("UTC"), tz, utc_instant.cast("timestamp_ntz"))
    return F.when(tz.isNotNull(), F.date_format(local, LOCAL_TIME_FORMAT))
