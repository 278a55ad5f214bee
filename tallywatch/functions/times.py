"""Time arithmetic and the ISO-8601 spelling of instants."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.columns import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)


def to_micros(length: timedelta) -> int:
    """A length of time in microseconds."""
    return length // MICROSECOND


def to_interval_string(length: timedelta) -> str:
    """A length of time as windows, watermarks and triggers take it."""
    return f"{to_micros(length)} microseconds"


def time_value(time: datetime | None) -> Column:
    """A time as a timestamp column, also when it is missing."""
    return F.lit(time).cast("timestamp")


def floor_to_multiple(number: Column, step: int) -> Column:
    """The largest multiple of ``step`` that is not above ``number``."""
    return number - F.pmod(number, F.lit(step))


def floor_time(time: ColumnOrName, length: timedelta) -> Column:
    """The start of the period holding ``time``, periods lying back to back from the epoch."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(time), to_micros(length)))


def ceil_time(time: ColumnOrName, length: timedelta) -> Column:
    """The first start of a period at or after ``time``."""
    return floor_time(to_column(time) + (length - MICROSECOND), length)


def parse_instant(text: ColumnOrName) -> Column:
    """The time that an ISO-8601 instant names, cut to microseconds; null for any other text.

    A cast alone would also take bare dates and times without a zone.
    """
    text = to_column(text)
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def format_instant(time: ColumnOrName) -> Column:
    """The time as a UTC instant with no fraction, milliseconds or microseconds, as it needs."""
    full = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return F.regexp_replace(full, r"(?:\.000)?000Z", "Z")
