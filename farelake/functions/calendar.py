"""Calendar expressions on wall-clock timestamps, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    hour,
    lit,
    sequence,
    to_date,
    weekday,
    when,
)

from farelake.functions.columns import any_of

# Day names, indexed by Spark's weekday().
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


class Month(NamedTuple):
    """A calendar month, also used as a year/month partition key."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in YYYY-MM format."""
        year, month = (int(part) for part in text.split("-"))
        if not 1 <= month <= 12:
            raise ValueError(f"{text} is not a month.")
        return cls(year, month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def plus(self, months: int) -> Month:
        """Return this month offset by the given number of months."""
        years, month_index = divmod(self.month - 1 + months, 12)
        return Month(self.year + years, month_index + 1)

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to ``end``, inclusive."""
        return [
            self.plus(offset)
            for offset in range(
                12 * (end.year - self.year) + end.month - self.month + 1
            )
        ]

    @property
    def first_day(self) -> date:
        """The month's first day."""
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        """The month's last day."""
        return self.plus(1).first_day - timedelta(days=1)


def distinct_months(days: Iterable[date]) -> list[Month]:
    """Return the sorted distinct months of the given dates."""
    return sorted({Month(day.year, day.month) for day in days})


def in_months(months: Iterable[Month], moment: str | None = None) -> Column:
    """Build a month filter on the date or timestamp column ``moment``, or on ``year`` and ``month`` if omitted."""
    year_col, month_col = (
        (F.year(moment), F.month(moment)) if moment else (col("year"), col("month"))
    )
    return any_of(
        (year_col == year) & month_col.isin([month.month for month in months_of_year])
        for year, months_of_year in groupby(
            sorted(months), key=lambda month: month.year
        )
    )


def day_name(moment: str) -> Column:
    """Return the day name ('Monday' to 'Sunday'), or 'Unknown' for null."""
    return coalesce(get(lit(list(DAY_NAMES)), weekday(moment)), lit("Unknown"))


def is_weekend(moment: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or null."""
    return coalesce(weekday(moment) >= DAY_NAMES.index("Saturday"), lit(False))


def hour_start(moment: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times that fall in a DST gap."""
    return to_date(moment).cast("timestamp_ntz") + hour(moment) * expr(
        "INTERVAL 1 HOUR"
    )


def duration_seconds(start: str, end: str) -> Column:
    """Return the wall-clock duration in whole seconds, or null if ``end`` is before ``start``."""
    return when(col(end) >= col(start), (col(end) - col(start)).cast("bigint"))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
