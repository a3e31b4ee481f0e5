"""Extract UTC date parts from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, year

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the timestamp's year in UTC."""
    return year(utc_date(timestamp))
