"""Month, week and date helpers.

Months are represented internally by an integer index, `year * 12 + month - 1`, so consecutive
months differ by one even across year boundaries. Columns holding this index are named `month`.
"""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    date_add,
    dayofweek,
    dayofyear,
    floor,
    get,
    last_day,
    least,
    lit,
    make_date,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    trunc,
    when,
)

from prorrata.functions import ColumnOrName, as_column
from prorrata.functions.text import matches_fully, name_key

Number = TypeVar("Number", int, Column)

# Month names from January to December, by language.
MONTH_NAMES = {
    "es": [
        "enero",
        "febrero",
        "marzo",
        "abril",
        "mayo",
        "junio",
        "julio",
        "agosto",
        "septiembre",
        "octubre",
        "noviembre",
        "diciembre",
    ],
    "en": [
        "january",
        "february",
        "march",
        "april",
        "may",
        "june",
        "july",
        "august",
        "september",
        "october",
        "november",
        "december",
    ],
}

SUNDAY, MONDAY = 1, 2
MAX_CALENDAR_MONTHS = 12 * date.max.year


def month_index(year: Number, month: Number) -> Number:
    """Return the month index for a year and month (1-12), given as integers or columns."""
    if isinstance(month, int) and not 1 <= month <= 12:
        raise ValueError(f"month must be from 1 to 12, not {month}")
    return year * 12 + month - 1


def date_to_month_index(day: date) -> int:
    """Convert a Python date to a month index."""
    return month_index(day.year, day.month)


def month_start(month: int) -> date:
    """Convert a month index to a Python date on the first day of that month."""
    return date(month // 12, month % 12 + 1, 1)


def month_range(first: int, last: int) -> Column:
    """Return an array of month indexes from `first` to `last`, inclusive."""
    if first > last:
        raise ValueError(
            f"{month_start(first):%Y-%m} comes after {month_start(last):%Y-%m}"
        )
    return sequence(lit(first), lit(last))


def month_of(date_col: ColumnOrName) -> Column:
    """Convert a date column to a month index."""
    return month_index(F.year(date_col), F.month(date_col))


def year_of(month: ColumnOrName = "month") -> Column:
    """Extract the year from a month index."""
    return floor(as_column(month) / 12).cast("int")


def month_of_year(month: ColumnOrName = "month") -> Column:
    """Extract the month number (1-12) from a month index."""
    return pmod(month, lit(12)) + 1


def year_and_month(month: ColumnOrName = "month") -> list[Column]:
    """Split a month index into the output columns `anio` and `mes`."""
    return [year_of(month).alias("anio"), month_of_year(month).alias("mes")]


def date_in_month(month: ColumnOrName, day: int = 1) -> Column:
    """Build a date from a month index and a day, clamped to the last day of the month."""
    first_day = make_date(year_of(month), month_of_year(month), lit(1))
    return (
        first_day
        if day == 1
        else least(date_add(first_day, day - 1), last_day(first_day))
    )


def calendar_week(date_col: ColumnOrName, first_weekday: int = SUNDAY) -> Column:
    """Return the non-ISO week of the year, which resets to 1 on 1 January, even midweek."""
    weekday_offset = pmod(dayofweek(trunc(date_col, "year")) - first_weekday, lit(7))
    return ceil((dayofyear(date_col) + weekday_offset) / 7).cast("int")


def month_name(number: ColumnOrName, language: str = "es") -> Column:
    """Return the capitalised name for a month number (1-12)."""
    names = lit([name.capitalize() for name in MONTH_NAMES[language]])
    return get(names, as_column(number) - 1)


def month_number(name: ColumnOrName) -> Column:
    """Map a Spanish month name to 1-12, ignoring case and surrounding spaces; null if unknown."""
    position = array_position(lit(MONTH_NAMES["es"]), name_key(name))
    return nullif(position, lit(0)).cast("int")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict dd/MM/yyyy or yyyy-MM-dd format, returning null if invalid."""
    iso = regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return when(
        matches_fully(iso, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), iso.try_cast("date")
    )
