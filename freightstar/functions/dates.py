"""Date keys, period indexes and calendar attributes.

Reports group by integer period *indexes* and format them as labels afterwards. Consecutive periods
have consecutive indexes, and no string formatting is needed per fact row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    lpad,
    make_date,
    quarter,
    trunc,
    weekday,
)

from freightstar.functions import as_column
from freightstar.functions.numbers import quotient


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def day_of_key(key: Column | str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    key = as_column(key)
    return make_date(_int_divide(key, 10000), _int_divide(key, 100) % 100, key % 100)


def month_index(day: Column | str) -> Column:
    """Return a date's month index, counted from January of year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def quarter_index(day: Column | str) -> Column:
    """Return a date's quarter index, counted from the first quarter of year 0."""
    return F.year(day) * 4 + quarter(day) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given index."""
    index = as_column(index)
    return make_date(_int_divide(index, 12), index % 12 + 1, lit(1))


def quarter_start(index: Column | str) -> Column:
    """Return the first day of the quarter with the given index."""
    return month_start(as_column(index) * 3)


def month_label(index: Column | str) -> Column:
    """Format a month index as a label such as ``2024-01``."""
    index = as_column(index)
    return _format_year_month(_int_divide(index, 12), index % 12 + 1)


def month_label_of_key(key: Column | str) -> Column:
    """Format the month of a ``yyyyMMdd`` key as a label such as ``2024-01``."""
    key = as_column(key)
    return _format_year_month(_int_divide(key, 10000), _int_divide(key, 100) % 100)


def quarter_label(index: Column | str) -> Column:
    """Format a quarter index as a label such as ``2024-Q1``."""
    index = as_column(index)
    return concat(
        _int_divide(index, 4).cast("string"), lit("-Q"), (index % 4 + 1).cast("string")
    )


def week_number(day: Column | str) -> Column:
    """Return the non-ISO week of the year: weeks start on Sunday and 1 January is in week 1."""
    year_start_offset = dayofweek(trunc(day, "year")) - 1
    return _int_divide(dayofyear(day) - 1 + year_start_offset, 7) + 1


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the date dimension's column expressions, keyed by name. Flags are 0 or 1."""
    day = as_column(day)
    attributes = {
        "date_key": date_key(day),
        "full_date": day,
        "day_number": dayofmonth(day),
        "day_name": date_format(day, "EEEE"),
        "day_of_week": dayofweek(day),
        "day_of_year": dayofyear(day),
        "week_number": week_number(day),
        "month_number": F.month(day),
        "month_name": date_format(day, "MMMM"),
        "quarter_number": quarter(day),
        "year": F.year(day),
        "year_month": month_label(month_index(day)),
        "year_quarter": quarter_label(quarter_index(day)),
        "is_weekend": (weekday(day) >= 5).cast("int"),
    }
    next_day = date_add(day, 1)
    for period in ("month", "quarter", "year"):
        attributes[f"is_{period}_start"] = (day == trunc(day, period)).cast("int")
        attributes[f"is_{period}_end"] = (next_day == trunc(next_day, period)).cast(
            "int"
        )
    return attributes


def _int_divide(value: Column, divisor: int) -> Column:
    return quotient(value, divisor).cast("int")


def _format_year_month(year: Column, month: Column) -> Column:
    return concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))
