"""Business time helpers: epoch time minus one hour, in UTC, unless a `BusinessClock` overrides it.

Nothing in this module depends on the Spark session time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo, available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
)

from saleday.functions.logic import any_of

BUSINESS_OFFSET_SECONDS = 3600
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = datetime(1970, 1, 1)


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date for None."""
    return expr(f"DATE'{day.isoformat()}'" if day else "date(NULL)")


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a timestamp_ntz literal, matching the type of the tables' timestamp columns."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def is_in_dates(column: Column | str, days: Collection[date | None]) -> Column:
    """Check whether a date column is in `days`, ignoring None entries."""
    column = col(column) if isinstance(column, str) else column
    return column.isin([date_literal(day) for day in sorted(set(days) - {None})])


def to_business_seconds(epoch_col: str = "create_timestamp") -> Column:
    """Convert an epoch column to seconds in business time."""
    return col(epoch_col) - BUSINESS_OFFSET_SECONDS


def business_day(epoch_col: str = "create_timestamp") -> Column:
    """Return the business day of an epoch column."""
    return BusinessClock().day(epoch_col)


def business_hour(epoch_col: str = "create_timestamp") -> Column:
    """Return the hour of the business day, from 0 to 23."""
    return (
        pmod(to_business_seconds(epoch_col), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to timestamp_ntz."""
    return timestamp_add("SECOND", seconds, timestamp_literal(_EPOCH))


def ceil_epoch_seconds(moment: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds, rounding up."""
    elapsed = moment - _EPOCH
    return elapsed.days * SECONDS_PER_DAY + elapsed.seconds + bool(elapsed.microseconds)


def day_start_epoch(day: date) -> int:
    """Return the first epoch second of a business day."""
    return (day - _EPOCH.date()).days * SECONDS_PER_DAY + BUSINESS_OFFSET_SECONDS


def day_end_epoch(day: date) -> int:
    """Return the last epoch second of a business day."""
    return day_start_epoch(day) + SECONDS_PER_DAY - 1


def placed_between(start_day: date, end_day: date) -> Column:
    """Check whether an order's business day is between `start_day` and `end_day`, inclusive.

    A range filter on the raw epoch column allows predicate pushdown; a filter
    on `business_day()` would read every row group.
    """
    return col("create_timestamp").between(
        day_start_epoch(start_day), day_end_epoch(end_day)
    )


def placed_on(days: Collection[date]) -> Column:
    """Check whether an order's business day is in `days`, using range filters for pushdown."""
    return any_of(
        [placed_between(start, end) for start, end in group_consecutive_days(days)]
    )


def group_consecutive_days(days: Collection[date]) -> list[list[date]]:
    """Merge consecutive days into inclusive [start, end] ranges."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and (day - ranges[-1][1]).days <= 1:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return ranges


def try_subtract_lag(day: date, lag: timedelta) -> date | None:
    """Return `day - lag`, or None if the result would be before `date.min`."""
    return day - lag if day - date.min >= lag else None


@dataclass(frozen=True)
class BusinessClock:
    """Maps epoch times to business days: subtracts a shift, then converts to an IANA `zone`."""

    zone: str = "UTC"
    shift_seconds: int = BUSINESS_OFFSET_SECONDS

    def __post_init__(self):
        if self.zone != "UTC" and self.zone not in available_timezones():
            raise ValueError(f"unknown time zone: {self.zone!r}")

    def day(self, epoch_col: str = "create_timestamp") -> Column:
        """Return the business day of an epoch column."""
        seconds = col(epoch_col) - self.shift_seconds
        if self.zone == "UTC":
            return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
        local_ts = convert_timezone(
            lit("UTC"), lit(self.zone), seconds_to_timestamp(seconds)
        )
        return local_ts.cast("date")

    def span(self, start_day: date, end_day: date) -> tuple[int, int]:
        """Return the first and last epoch second of a date range, accounting for DST."""
        next_day = end_day + timedelta(days=end_day < date.max)
        start = day_start_epoch(start_day) - self._lead(start_day)
        end = day_end_epoch(end_day) - self._lead(next_day)
        return start, end

    def wall_time(self, moment: datetime) -> datetime:
        """Convert a datetime to naive local time in `zone`. Naive input is treated as UTC."""
        aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
        return aware.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)

    def _lead(self, day: date) -> int:
        """Return how many seconds earlier this clock's day starts than the default business day."""
        offset = ZoneInfo(self.zone).utcoffset(datetime.combine(day, time.min))
        return (
            int(offset.total_seconds()) + BUSINESS_OFFSET_SECONDS - self.shift_seconds
        )
