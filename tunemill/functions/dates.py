"""Helpers for dates, date keys and time ranges, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def day_number(instant: Column | str) -> Column:
    """Return the UTC epoch day of a timestamp (days since 1970-01-01)."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(day_number(instant))


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer YYYYMMDD key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def key_of_day(day: date) -> int:
    """Convert a Python date to an integer YYYYMMDD key, matching ``date_key``."""
    return day.year * 10_000 + day.month * 100 + day.day


def day_of_key(date_id: Column) -> Column:
    """Convert a YYYYMMDD date key to a date."""
    month_id = month_key(date_id)
    return F.make_date(
        F.floor(month_id / 100).cast("int"), month_id % 100, date_id % 100
    )


def month_key(date_id: Column) -> Column:
    """Convert a date key to an integer YYYYMM key."""
    return F.floor(date_id / 100).cast("int")


def year_and_month(day: Column | str) -> list[Column]:
    """Return the ``year`` and ``month`` columns that monthly marts are keyed on."""
    return [
        F.year(day).cast("smallint").alias("year"),
        F.month(day).cast("smallint").alias("month"),
    ]


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by exactly ``offset``. Adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(instant) + to_microseconds(offset))


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    years, month_index = divmod(month.month - 1 + num_months, 12)
    return date(month.year + years, month_index + 1, 1)


def start_of_day(day: date, zone: str = "UTC") -> datetime:
    """Return the start of ``day`` in ``zone`` as a timezone-aware datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone))


def date_keys_between(start: datetime, end: datetime) -> list[int]:
    """Return the UTC date keys from ``start`` (inclusive) to ``end`` (exclusive)."""
    first_day = start.astimezone(UTC).date()
    last_day = (end.astimezone(UTC) - timedelta(microseconds=1)).date()
    return [
        key_of_day(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ]


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last`` in the time zone ``zone``."""

    first: date
    last: date
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The last day, {self.last}, lies before the first, {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __str__(self) -> str:
        return f"{self.first}_{self.last}_{self.zone.replace('/', '-')}"

    def hold(self, column: str) -> Column:
        """Return a filter for timestamps within this range that supports predicate pushdown."""
        start, end = self.bounds()
        return (F.col(column) >= start) & (F.col(column) < end)

    def bounds(self) -> tuple[datetime, datetime]:
        """Return the inclusive start and exclusive end timestamps."""
        return start_of_day(self.first, self.zone), start_of_day(
            self.last + timedelta(days=1), self.zone
        )

    def date_keys(self) -> list[int]:
        """Return the keys of the UTC dates that overlap this range."""
        return date_keys_between(*self.bounds())


def build_day_overlap_filter(
    epoch_days: Iterable[int],
    start_col: str,
    end_col: str | None = None,
    ranges: int = 32,
) -> Column:
    """Build a filter for timestamps, or intervals up to ``end_col``, that overlap ``epoch_days``.

    It uses simple range predicates that can be checked against Parquet statistics. If more than
    ``ranges`` are needed, the closest ranges are merged, so false positives are possible.
    """
    epoch_days = sorted(set(epoch_days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(nlargest(ranges - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    range_starts = epoch_days[:1] + [next_day for _, next_day in largest_gaps]
    range_ends = [prev_day for prev_day, _ in largest_gaps] + epoch_days[-1:]

    def day_to_timestamp(day: int) -> Column:
        return F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))

    predicates = [
        (F.col(end_col or start_col) >= day_to_timestamp(first))
        & (F.col(start_col) < day_to_timestamp(last + 1))
        for first, last in zip(range_starts, range_ends)
    ]
    return reduce(or_, predicates, F.lit(False))
