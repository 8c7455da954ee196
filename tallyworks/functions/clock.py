"""UTC timestamp helpers, computed from epoch offsets so that results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400

# Regexes for yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DAY_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def in_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` to UTC, defaulting to the current time. Naive datetimes are assumed to be in UTC."""
    if moment is None:
        return datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime | None = None) -> Column:
    """Return :func:`in_utc` as a constant column. A plain literal would shift very early times via Julian rebasing."""
    return F.timestamp_micros(
        F.lit((in_utc(moment) - EPOCH) // timedelta(microseconds=1))
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def clock_label(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a time of day, e.g. ``06:05 UTC``. Null is treated as midnight."""
    second_of_day = F.pmod(F.coalesce(epoch_seconds, F.lit(0)), F.lit(SECONDS_PER_DAY))
    hours = F.floor(second_of_day / 3600)
    minutes = F.floor(second_of_day % 3600 / 60)
    return F.concat(
        F.lpad(hours, 2, "0"), F.lit(":"), F.lpad(minutes, 2, "0"), F.lit(" UTC")
    )


def utc_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def parse_utc_text(text: Column) -> Column:
    """Parse the output of :func:`utc_text`. Returns null unless the text is a valid timestamp in that exact format."""
    return F.when(
        text.rlike(rf"\A{TIME_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
