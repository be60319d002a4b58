"""Build and upsert the dimension tables of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from freightstar.functions.dates import calendar_attributes
from freightstar.operators.combine import union_tables
from freightstar.operators.ordering import add_surrogate_keys
from freightstar.rules import DEFAULT_RULES, Rules
from freightstar.schemas import DIM_DATE, Table


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``full_date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    )


def build_date_dimension(
    spark: SparkSession, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the role-playing date dimension shared by order, ship, delivery and stock dates."""
    dates_df = build_date_spine(spark, rules.calendar_start, rules.calendar_end)
    return dates_df.withColumns(calendar_attributes("full_date")).select(
        *DIM_DATE.schema.names
    )


def extract_members(table: Table, df: DataFrame) -> DataFrame:
    """Return the distinct dimension members in ``df``, without surrogate keys."""
    return df.to(table.traced_schema).drop(table.primary_key).distinct()


def build_dimension(table: Table, df: DataFrame) -> DataFrame:
    """Build a dimension from the members in ``df``, with surrogate keys starting at 1."""
    return add_surrogate_keys(extract_members(table, df), table.primary_key)


def upsert_dimension(
    table: Table, existing_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return the dimension with the members in ``source_df`` upserted by natural key (SCD Type 1).

    Facts reference existing members, so these are never deleted and keep their surrogate keys. New
    members continue the key sequence.
    """
    surrogate_key = table.primary_key
    natural_key = table.natural_key
    incoming_df = extract_members(table, source_df).alias("offered")
    existing_df = existing_df.alias("stored")
    join_condition = col(f"offered.{natural_key}").eqNullSafe(
        col(f"stored.{natural_key}")
    )
    max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
    unchanged_df = existing_df.join(incoming_df, join_condition, "left_anti")
    updated_df = incoming_df.join(existing_df, join_condition).select(
        surrogate_key, "offered.*"
    )
    inserted_df = add_surrogate_keys(
        incoming_df.join(existing_df, join_condition, "left_anti"),
        surrogate_key,
        max_key + 1,
    )
    return union_tables([unchanged_df, updated_df, inserted_df])
