"""Table profiling: row, null, duplicate and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    isnan,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from freightstar.functions.numbers import distinct_sketch, zero_if_null
from freightstar.operators.combine import union_with_source
from freightstar.operators.constraints import aggregate_per_column
from freightstar.operators.dedupe import (
    MAYBE_DUPLICATE_COLUMN,
    flag_possible_duplicates,
)
from freightstar.sources.tables import Tables

# Tables modified by cleaning, in the order they appear in the quality report.
REPORTED_TABLES = ("customers", "suppliers", "orders", "shipments", "inventory")


def summarize_table(df: DataFrame, date_col: Column | str | None = None) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_rows`` and ``null_count`` across all columns.

    If ``date_col`` is given, also return its ``first_date`` and ``last_date``. Possible duplicates
    are compared on all columns. Other rows are counted map-side, so ``df`` should be a table scan.
    """
    nulls_per_row = sum(col(name).isNull().cast("int") for name in df.columns)
    duplicate_candidate = when(col(MAYBE_DUPLICATE_COLUMN), struct(*df.columns)).alias(
        "_suspect"
    )
    distinct_count = when(isnull("_suspect"), col("_rows")).otherwise(1)
    date_aggs = {} if date_col is None else {"first_date": F.min, "last_date": F.max}
    return (
        flag_possible_duplicates(df)
        .groupBy(duplicate_candidate)
        .agg(
            count("*").alias("_rows"),
            F.sum(nulls_per_row).alias("_empty"),
            *(agg_fn(date_col).alias(name) for name, agg_fn in date_aggs.items()),
        )
        .agg(
            zero_if_null(F.sum("_rows")).alias("row_count"),
            zero_if_null(F.sum(distinct_count)).alias("distinct_rows"),
            zero_if_null(F.sum("_empty")).alias("null_count"),
            *(agg_fn(name).alias(name) for name, agg_fn in date_aggs.items()),
        )
    )


def build_quality_report(
    tables: Tables, table_names: Sequence[str] = REPORTED_TABLES
) -> DataFrame:
    """Return the row, null and duplicate row counts for the given cleaned tables."""
    summaries = union_with_source(
        {name.title(): summarize_table(tables[name]) for name in table_names}
    )
    duplicate_rows = (col("row_count") - col("distinct_rows")).alias("duplicate_rows")
    return summaries.select("table_name", "row_count", "null_count", duplicate_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row, missing value (null or NaN) and approximate distinct counts per column.

    Runs in a single scan, and each task shuffles only one sketch per column.
    """

    def build_metrics(col_name: str) -> dict[str, Column]:
        is_missing = col(col_name).isNull()
        if isinstance(df.schema[col_name].dataType, DoubleType | FloatType):
            is_missing |= isnan(col_name)
        sketch = distinct_sketch(when(~is_missing, xxhash64(col_name)))
        return {
            "row_count": count("*"),
            "null_count": count_if(is_missing),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(df, df.columns, build_metrics)
