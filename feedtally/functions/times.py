"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel value for feed events that have no timestamp.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Inclusive epoch-second bounds of years 1 to 9999, the range supported by Python and many
# databases.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time.min, UTC)


def day_in(days: Iterable[date]) -> Column:
    """Check whether the `day` column is in `days`.

    Dates are passed as strings because PySpark cannot convert dates with very early years.
    """
    return F.col("day").isin(
        [F.lit(day.isoformat()).cast("date") for day in sorted(days)]
    )


def time_bucket_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length `seconds` that contains `ts`."""
    return F.floor(F.unix_seconds(ts) / seconds)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round `ts` down to the start of its epoch-aligned bucket of length `seconds`."""
    return F.timestamp_seconds(time_bucket_index(ts, seconds) * seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `ts`."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(time_bucket_index(ts, HOUR), F.lit(24)).cast("int")


def has_valid_timestamp(ts: str = "event_ts") -> Column:
    """Check that `ts` is later than `EPOCH`, the sentinel for a missing timestamp."""
    return F.col(ts) > F.lit(EPOCH)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond.

    Values outside years 1 to 9999 become null.
    """
    micros = F.rint(seconds * MICROS_PER_SECOND).cast("bigint")
    is_in_range = (seconds >= MIN_EPOCH_SECONDS) & (seconds < MAX_EPOCH_SECONDS + 1)
    return F.when(is_in_range, F.timestamp_micros(micros))


def clamp_timestamp(ts: Column | str) -> Column:
    """Clamp `ts` to years 1 to 9999."""
    micros = F.unix_micros(ts)
    min_micros = MIN_EPOCH_SECONDS * MICROS_PER_SECOND
    max_micros = (MAX_EPOCH_SECONDS + 1) * MICROS_PER_SECOND - 1
    clamped = (
        F.when(micros < min_micros, min_micros)
        .when(micros > max_micros, max_micros)
        .otherwise(micros)
    )
    return F.timestamp_micros(clamped)
