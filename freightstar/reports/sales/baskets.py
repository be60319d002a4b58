"""Market basket analysis. A basket is the set of products one customer ordered on one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from freightstar.functions.numbers import safe_divide
from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize

_BASKET_KEY = ["customer_id", "order_date"]
_MAX_ISOLATED_KEYS = 10_000


def find_frequent_pairs(
    orders: DataFrame, min_baskets: int = 3, support_divisor: int = 10_000
) -> DataFrame:
    """Return frequent product pairs with their confidence and lift.

    A pair must appear in at least ``min_baskets`` baskets and 1/``support_divisor`` of all baskets.
    Products below this minimum support cannot be in a frequent pair and are pruned first. The
    largest baskets are not exploded into pairs: they are too few to make a pair frequent on their
    own, so they are only checked for candidate pairs with enough support in the other baskets.
    All counts are exact.
    """
    purchases = orders.filter(col("quantity") > 0)
    items = materialize(purchases.select(*_BASKET_KEY, "product_id").distinct())
    basket_count = items.select(_BASKET_KEY).distinct().count()
    min_support = max(min_baskets, -(-basket_count // support_divisor))
    frequent_products = (
        items.groupBy("product_id").count().filter(col("count") >= min_support)
    )
    baskets = materialize(
        lookup(items, frequent_products, "product_id")
        .groupBy(_BASKET_KEY)
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .withColumn("size", size("products"))
        .filter(col("size") > 1)
    )

    max_large_baskets = min(min_support // 2, _MAX_ISOLATED_KEYS)
    largest_sizes = (
        baskets.select("size").orderBy(desc("size")).limit(max_large_baskets + 1)
    )
    is_large = col("size") > (largest_sizes.agg(F.min("size")).first()[0] or 0)
    large_baskets_by_product = (
        baskets.filter(is_large)
        .withColumn("product_id", explode("products"))
        .groupBy("product_id")
        .agg(collect_list(concat_ws(" ", *_BASKET_KEY)).alias("large"))
    )
    product_stats = frequent_products.join(
        large_baskets_by_product, "product_id", "left"
    )

    pairs = (
        baskets.filter(~is_large)
        .select("*", posexplode("products").alias("place", "product_a"))
        .withColumn(
            "product_b", explode(F.slice("products", col("place") + 2, col("size")))
        )
        .groupBy("product_a", "product_b")
        .count()
        .filter(col("count") >= min_support - max_large_baskets)
    )
    for side in "ab":
        renamed_df = product_stats.toDF(
            f"product_{side}", f"baskets_{side}", f"large_{side}"
        )
        pairs = lookup(pairs, renamed_df, f"product_{side}")
    pair_support = col("pair_baskets")
    large_basket_support = zeroifnull(array_size(array_intersect("large_a", "large_b")))
    return (
        pairs.withColumn("pair_baskets", col("count") + large_basket_support)
        .filter(pair_support >= min_support)
        .select(
            "product_a",
            "product_b",
            pair_support,
            "baskets_a",
            "baskets_b",
            safe_divide(pair_support, "baskets_a").alias("confidence_ab"),
            safe_divide(pair_support, "baskets_b").alias("confidence_ba"),
            (
                safe_divide(pair_support, "baskets_a") * basket_count / col("baskets_b")
            ).alias("lift"),
        )
    )
