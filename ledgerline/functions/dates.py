"""Lenient parsing of order-day text into dates and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import utrim

DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_order_day(c: Column) -> Column:
    """Date from trimmed ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real day; else NULL."""
    t = utrim(c)
    return (
        F.when(t.rlike(DAY_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
        .when(t.rlike(DAY_TIME_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"))
    )


def month_label(day: Column) -> Column:
    """``yyyy-MM`` of a date; NULL with it."""
    return F.date_format(day, "yyyy-MM")
