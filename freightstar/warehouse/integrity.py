"""Validate a table against its declared key and not-null constraints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from freightstar.operators.constraints import count_if_valid, violations
from freightstar.schemas import Table


class IntegrityError(Exception):
    """Raised when rows cannot be loaded because they violate a constraint."""


def audit(
    table: Table, df: DataFrame, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one row per table constraint, with the number of rows that violate it.

    ``rule`` is ``required``, ``unique`` or ``foreign_key``.
    """
    return violations(df, *_get_constraints(table, read_parent)).drop("row_count")


def enforce_constraints(
    table: Table, df: DataFrame, read_parent: Callable[[Table], DataFrame]
) -> int:
    """Raise ``IntegrityError`` if any row violates a table constraint.

    Returns the number of rows checked, which is 0 for a table without constraints.
    """
    if not (table.primary_key or table.foreign_keys):
        return 0
    required_columns, unique_keys, parent_keys = _get_constraints(table, read_parent)
    if all(
        isinstance(df.schema[key].dataType, IntegralType)
        for key in (*unique_keys, *parent_keys)
    ):
        row_count = count_if_valid(df, required_columns, unique_keys, parent_keys)
        if row_count is not None:
            return row_count
    results = violations(df, required_columns, unique_keys, parent_keys).collect()
    errors = [
        f"{result.rule} {result.column_name}: {result.violations} rows"
        for result in results
        if result.violations
    ]
    if errors:
        raise IntegrityError(f"{table.name} violates {'; '.join(errors)}")
    return max(result.row_count or 0 for result in results)


def _get_constraints(
    table: Table, read_parent: Callable[[Table], DataFrame]
) -> tuple[list[str], list[str], dict[str, DataFrame]]:
    required_columns = [name for name in (table.primary_key, *table.required) if name]
    unique_keys = [key for key in (table.primary_key, table.natural_key) if key]
    parent_keys = {
        key.column: read_parent(key.parent).select(key.parent.primary_key)
        for key in table.foreign_keys
    }
    return required_columns, unique_keys, parent_keys
