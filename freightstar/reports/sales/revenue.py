"""Revenue aggregations by any attribute, and revenue concentration by customer or product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, struct, when

from freightstar.functions.dates import quarter_index, quarter_label
from freightstar.functions.numbers import money_sum, percent
from freightstar.operators.combine import union_and_sum
from freightstar.operators.ordering import add_running_totals, top_per_group
from freightstar.sources.scratch import materialize


def aggregate_revenue(orders: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Return ``order_count``, ``units`` and exact ``revenue`` per group."""
    return orders.groupBy(*by).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Cube totals and exact distinct customer counts by region, segment, category and quarter.

    ``total_mask`` is the grouping ID, with a bit set for each rolled-up dimension: 8, 4, 2 and 1,
    in that order.

    A plain cube would expand every order 16 times to count distinct customers. Each customer has
    only one region and segment, so customer counts are additive across those dimensions. Only
    category and quarter need expanding before the count, and that expansion runs on per-customer
    totals rather than on orders.
    """
    cube_keys = ("total_mask", "region", "segment", "category", "year_quarter")
    base_cols = {"total_mask": lit(0), "year_quarter": quarter_index("order_date")}
    totals = aggregate_revenue(
        orders.withColumns(base_cols), ["customer_id", *cube_keys]
    )
    expanded = _expand_grouping_sets(totals, category=2, year_quarter=1)
    customer_totals = union_and_sum(["customer_id", *cube_keys], expanded).drop(
        "customer_id"
    )
    group_totals = union_and_sum(
        cube_keys, customer_totals.withColumn("customer_count", lit(1))
    )
    return (
        union_and_sum(
            cube_keys, _expand_grouping_sets(group_totals, region=8, segment=4)
        )
        .withColumn("year_quarter", quarter_label("year_quarter"))
        .select(*cube_keys, "order_count", "customer_count", "units", "revenue")
    )


def rank_quarterly_leaders(
    orders: DataFrame, id_col: str, measure: str, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the top ``count`` values of ``id_col`` by ``measure`` in each group and quarter.

    ``measure`` is an output column of ``aggregate_revenue``; ``group_total`` is its sum over all
    IDs in the group and quarter. Ties are broken by ascending ID.
    """
    group = struct(*by, quarter_index("order_date").alias("year_quarter")).alias(
        "group"
    )
    totals = materialize(
        aggregate_revenue(orders, [group, id_col]).select("group", id_col, measure)
    )
    return (
        top_per_group(totals, ["group"], [desc(measure), id_col], count, "rank_no")
        .join(totals.groupBy("group").agg(F.sum(measure).alias("group_total")), "group")
        .select("group.*", "rank_no", id_col, measure, "group_total")
        .withColumn("year_quarter", quarter_label("year_quarter"))
    )


def assign_abc_classes(
    orders: DataFrame, id_col: str, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank IDs with positive revenue and assign ABC classes by cumulative revenue share.

    An ID is in class A if those ranked above it account for less than ``a_pct`` percent of the
    revenue, in B if they account for less than ``b_pct``, and otherwise in C.
    """
    revenue = col("revenue")
    totals = aggregate_revenue(orders, [id_col]).select(id_col, "revenue")
    positive_totals = materialize(totals.filter(revenue > 0))
    total = positive_totals.agg(F.sum(revenue)).scalar()
    ranked = add_running_totals(
        positive_totals, [revenue.desc(), id_col], rank_no=lit(1), reached=revenue
    )
    preceding = (col("reached") - revenue) * 100
    abc_class = when(preceding < total * a_pct, "A").when(
        preceding < total * b_pct, "B"
    )
    return ranked.select(
        id_col,
        "revenue",
        "rank_no",
        percent("reached", total).alias("cumulative_pct"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_price_realisation(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare actual and list-price revenue. Skip imputed prices, which are not real charges."""
    price = col("unit_price")
    list_price = col("base_price")
    return (
        orders.filter(~col("price_filled") & list_price.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("order_count"),
            count_if(price < list_price).alias("below_list_count"),
            money_sum("revenue").alias("revenue"),
            money_sum(col("quantity") * list_price).alias("list_revenue"),
        )
        .withColumn("realisation_pct", percent("revenue", "list_revenue"))
    )


def _expand_grouping_sets(df: DataFrame, **grouping_bits: int) -> DataFrame:
    """Repeat rows per grouping set, nulling rolled-up dimensions and setting their mask bits."""
    for dimension, bit in grouping_bits.items():
        df = df.withColumn("_bit", explode(lit([0, bit]))).withColumns(
            {
                dimension: when(col("_bit") == 0, col(dimension)),
                "total_mask": col("total_mask") + col("_bit"),
            }
        )
    return df.drop("_bit")
