"""Convert epoch seconds to UTC calendar periods. Day arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc

from tallymill.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def time_bucket(epoch_seconds: ColumnOrName, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, for fixed-width buckets of ``bucket_seconds``."""
    return floor(as_column(epoch_seconds) / bucket_seconds)


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def week_start(epoch_seconds: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(utc_date(epoch_seconds), "week")


def month_start(epoch_seconds: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_date(epoch_seconds), "month")
