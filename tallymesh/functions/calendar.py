"""UTC date and hour expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tallymesh.functions.arithmetic import integer_divide

_MICROS_PER_HOUR = 3600 * 10**6
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = integer_divide(
        _floor_micros(timestamp, _MICROS_PER_DAY), _MICROS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))
