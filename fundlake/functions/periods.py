"""Helpers for periods (``YYYYMM``), dates and calendars."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# One year, or the first and last of a range.
Years = int | str | Sequence[int | str]

YEAR = "[1-9][0-9]{3}"
MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
PERIOD_PATTERN = YEAR + MONTH_PATTERN
ALL_MONTHS = tuple(f"{month:02d}" for month in range(1, 13))
QUARTER_END_MONTHS = ("03", "06", "09", "12")

# Spark's cast also accepts "2024" and "2024-1-5 noon", so text is checked against these first.
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = rf"\A[ \t\r\n]*+(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_PATTERN})?[ \t\r\n]*+\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def is_year(text: Column) -> Column:
    """Check whether the text is a year from 1000 to 9999."""
    return text.rlike(rf"\A{YEAR}\z")


def is_period(text: Column) -> Column:
    """Check whether the text is exactly ``YYYYMM`` with a valid month."""
    return text.rlike(rf"\A{PERIOD_PATTERN}\z")


def closes_quarter(period: Column) -> Column:
    """Check whether the text is a quarter-end period (March, June, September or December)."""
    return is_period(period) & F.substring(period, 5, 2).isin(*QUARTER_END_MONTHS)


def extract_year(period: Column) -> Column:
    """Extract the year from a yearly, monthly or daily period; null if it cannot be parsed."""
    return F.substring(period, 1, 4).try_cast("int")


def period_to_month_index(period: Column) -> Column:
    """Convert a valid period to a month index, so that subtraction gives the months between periods."""
    return extract_year(period) * 12 + F.substring(period, 5, 2).try_cast("int") - 1


def date_to_month_index(day: Column) -> Column:
    """Convert a date to the month index used by :func:`period_to_month_index`."""
    return F.year(day) * 12 + F.month(day) - 1


def period_at(number: Column) -> Column:
    """Convert a month index to a period; the inverse of :func:`period_to_month_index`."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("string")


def period_end_date(period: Column) -> Column:
    """Return the last day of a valid period."""
    return F.last_day(compact_date(F.concat(period, F.lit("01"))))


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or null (which explodes to no rows) if reversed."""
    return F.when(start <= end, F.sequence(start, end))


def periods_of_year(year: Column, months: tuple[str, ...] = ALL_MONTHS) -> Column:
    """Return an array of a year's periods for the given months (all twelve by default)."""
    return F.transform(
        F.lit(list(months)), lambda month: F.concat(year.cast("string"), month)
    )


def periods_between(start: Column, end: Column) -> Column:
    """Return an array of periods from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    return F.transform(
        inclusive_range(period_to_month_index(start), period_to_month_index(end)),
        period_at,
    )


def is_weekday(day: Column) -> Column:
    """Check whether the date falls on Monday to Friday."""
    return F.weekday(day) < 5


def weekdays_of_year(year: Column) -> Column:
    """Return all weekdays (Monday to Friday) in a year as an array of dates."""
    days = F.sequence(
        F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))
    )
    return F.filter(days, is_weekday)


def sheet_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as a date, returning null for notes and invalid dates."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_sheet_month(text: Column) -> Column:
    """Parse text with :func:`sheet_date` and truncate it to the first day of the month."""
    return F.trunc(sheet_date(text), "month")


def compact_date(text: Column) -> Column:
    """Parse ``YYYYMMDD`` as a date, returning null if invalid."""
    iso_date = F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def validate_period(period: str) -> str:
    """Return ``period`` if it is a valid ``YYYYMM`` string, otherwise raise ``ValueError``."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"not a month in the form YYYYMM: {period!r}")
    return period


def validate_years(years: Years) -> tuple[str, str]:
    """Return the first and last year of ``years``, or raise ``ValueError`` if invalid."""
    bounds = (
        [str(years)] if isinstance(years, int | str) else [str(year) for year in years]
    )
    if len(bounds) not in (1, 2) or not all(
        re.fullmatch(YEAR, year) for year in bounds
    ):
        raise ValueError(f"years must be one or two numbers of four digits: {years!r}")
    if bounds[0] > bounds[-1]:
        raise ValueError(f"the range of years is reversed: {years!r}")
    return bounds[0], bounds[-1]


def in_period_range(start: str, end: str) -> Column:
    """Build a filter for yearly, monthly and daily ``period`` values in an inclusive range of years or months."""
    return F.col("period").between(start, end) | F.col("period").startswith(end)


def build_period_filter(
    period: str | None = None, years: Years | None = None
) -> Column:
    """Build a filter on the ``period`` column for one year or month, or an inclusive range of years.

    The filter is pushed down to the Parquet scan and matches all rows if neither argument is given.
    Malformed, reversed or conflicting arguments raise ``ValueError``.
    """
    if period is not None and years is not None:
        raise ValueError("give a period or a range of years, not both")
    if period is not None:
        if not re.fullmatch(f"{YEAR}{MONTH_PATTERN}?", period):
            raise ValueError(f"not a period in the form YYYY or YYYYMM: {period!r}")
        return F.col("period").startswith(period)
    return F.lit(True) if years is None else in_period_range(*validate_years(years))


def period_start_date(period: str) -> date:
    """Return the first day of a ``YYYYMM`` period, as stored in ``month`` columns."""
    return date(int(validate_period(period)[:4]), int(period[4:]), 1)
