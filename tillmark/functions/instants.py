"""UTC day and week expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofweek,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_DAY = 86_400_000_000


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as days since 1970-01-01."""
    micros = unix_micros(timestamp)
    return ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def utc_day_start(epoch_day: int) -> Column:
    """Return the timestamp at the start of the given UTC epoch day."""
    return timestamp_micros(lit(epoch_day * MICROS_PER_DAY))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Sunday that starts the timestamp's UTC week."""
    date = date_from_unix_date(utc_epoch_day(timestamp))
    return date_sub(date, dayofweek(date) - 1)
