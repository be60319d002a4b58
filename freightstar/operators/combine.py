"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from freightstar.functions.numbers import zero_if_null


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union tables, adding each row's source table name as the first column."""
    return union_tables(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def union_and_sum(group_cols: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union tables, group by ``group_cols`` and sum every other column, defaulting to 0.

    Use this to combine measures from different fact tables: unlike a join, it cannot fan out
    rows, and a null key is treated as an ordinary group.
    """
    combined = union_tables(tables)
    measures = (name for name in combined.columns if name not in group_cols)
    return combined.groupBy(*group_cols).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in measures)
    )
