"""Date ranges, the reporting calendar and economic periods."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dayofmonth,
    explode,
    expr,
    lit,
    make_ym_interval,
    quarter,
    sequence,
    trunc,
    weekofyear,
)


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this also handles the very early years found in bad data."""
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Unlike ``lit``, this does not depend on the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def is_in_days(day: str, dates: Collection[date]) -> Column:
    """Check whether the date or yyyy-MM-dd expression ``day`` is in ``dates``.

    ``isin`` would make several JVM calls per value, and a load can cover thousands of dates.
    """
    in_list = ", ".join(f"'{d.isoformat()}'" for d in sorted(dates))
    return expr(f"{day} IN ({in_list})") if dates else lit(False)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. It is empty when ``last`` is before ``first``."""

    first: date
    last: date

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @property
    def length(self) -> int:
        """The number of days in the range."""
        return max(0, (self.last - self.first).days + 1)

    @property
    def years(self) -> range:
        """The calendar years that the range spans."""
        return range(self.first.year, self.last.year + 1)

    def overlap(self, other: DayRange) -> DayRange:
        """Return the intersection of the two ranges."""
        return DayRange(max(self.first, other.first), min(self.last, other.last))

    def covers(self, day: Column | str) -> Column:
        """Check whether the date column ``day`` is within the range."""
        day = col(day) if isinstance(day, str) else day
        return day.between(day_literal(self.first), day_literal(self.last))

    def covers_text(self, col_name: str) -> Column:
        """Like ``covers``, for strings that start with a valid yyyy-MM-dd date. Supports row group pruning."""
        upper_bound = f"{self.last.isoformat()[:8]}{self.last.day + 1:02}"
        return (col(col_name) >= self.first.isoformat()) & (col(col_name) < upper_bound)


# The earliest date included in loads and reports.
FIRST_DAY = date(2020, 1, 1)

# Economic periods compared in reports.
COVID_PERIOD = DayRange(date(2020, 3, 1), date(2021, 6, 30))
RATE_HIKE_PERIOD = DayRange(date(2022, 3, 1), date(2023, 7, 31))

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def calendar_until(as_of: date) -> DayRange:
    """Return the reporting calendar up to and including ``as_of``."""
    return DayRange(FIRST_DAY, as_of)


def date_key(day: str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def date_attributes(day: str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name. Weeks are ISO weeks."""
    return {
        "year": F.year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "month_name": date_format(day, "MMMM"),
        "week_of_year": weekofyear(day),
        "is_covid_period": COVID_PERIOD.covers(day),
        "is_rate_hike_period": RATE_HIKE_PERIOD.covers(day),
    }


def received_period_start(unit: str) -> Column:
    """Truncate ``date_received`` to the 'week', 'month' or 'quarter', aliased as ``<unit>_start``."""
    return trunc("date_received", unit).alias(f"{unit}_start")


def explode_periods(span: DayRange, unit: str) -> Column:
    """Explode to one row per 'month' or 'quarter' overlapping ``span``, aliased as in ``received_period_start``."""
    first = trunc(day_literal(span.first), unit)
    last = day_literal(span.last)
    starts = (
        sequence(first, last, make_ym_interval(months=lit(_MONTHS_PER_UNIT[unit])))
        if span.length
        else array()
    )
    return explode(starts.cast("array<date>")).alias(f"{unit}_start")


def months_before(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def completed_periods(as_of: date, unit: str) -> DayRange:
    """Return the reporting calendar up to, but excluding, the 'quarter' or 'year' that contains ``as_of``."""
    return DayRange(
        FIRST_DAY,
        months_before(as_of, (as_of.month - 1) % _MONTHS_PER_UNIT[unit]) - timedelta(1),
    )


def twelve_months_before(day: date) -> DayRange:
    """Return the twelve full months before the month of ``day``."""
    return DayRange(months_before(day, 12), months_before(day, 0) - timedelta(1))
