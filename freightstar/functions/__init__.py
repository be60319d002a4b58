"""Column expressions. All use Spark's built-in functions, so they run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    The optimizer may inline an expression into a higher-order function's lambda, where it would be
    re-evaluated for every element. A lambda variable is never inlined.
    """
    return transform(array(value), body)[0]
