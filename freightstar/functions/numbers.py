"""Column helpers for exact monetary arithmetic, safe division and integer conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    hll_sketch_agg,
    lit,
    raise_error,
    try_divide,
    when,
)

from freightstar.functions import as_column
from freightstar.schemas import MONEY, MONEY_TOTAL

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Return quantity times price, exact to the cent, or null if it overflows the money type."""
    return (as_column(quantity) * as_column(price)).try_cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, using a wider type to avoid overflow."""
    return F.sum(as_column(amount).cast(MONEY_TOTAL))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero to a ``bigint``, without the precision loss of ``/``."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return safe_divide(as_column(part).cast("double") * 100, total)


def clip_lower(value: Column | str, floor: int = 0) -> Column:
    """Clip values to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < floor, floor).otherwise(value)


def null_if_outside_int_range(value: Column | str) -> Column:
    """Replace NaN and values outside the 32-bit integer range with null."""
    value = as_column(value)
    return when(value.between(INT_MIN, INT_MAX), value)


def whole_number(value: Column | str, strict: bool = False) -> Column:
    """Round half away from zero to an integer. With ``strict``, fractional values fail the job."""
    value = as_column(value)
    rounded = F.round(value)
    if strict:
        error_message = concat(lit("not a whole number: "), value.cast("string"))
        rounded = when(rounded != value, raise_error(error_message)).otherwise(rounded)
    return rounded.cast("int")


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate integers into a mergeable HyperLogLog sketch with about 0.8% standard error."""
    return hll_sketch_agg(value, 14)
