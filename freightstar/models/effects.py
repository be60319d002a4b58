"""Estimate carrier, warehouse and customer effects on transit days using ridge regression.

Given the carrier and warehouse effects, a customer's effect is its regularised mean residual.
Substituting it leaves a linear system in carriers and warehouses only, which the conjugate
gradient method solves with one pass over the data per iteration. Vectors are DataFrames with one
row per ``slot``, so factors may have any cardinality; only dot products are collected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from freightstar.operators.combine import union_tables
from freightstar.operators.joins import broadcast_if_small, lookup
from freightstar.operators.ordering import add_surrogate_keys
from freightstar.sources.scratch import materialize

_SHARED_FACTORS = ("carrier", "warehouse")


def estimate_transit_effects(
    shipments: DataFrame, penalty: float = 10, tolerance: float = 1e-4
) -> DataFrame:
    """Return mean transit days and ``effect_days`` for each carrier, warehouse and customer.

    The effects are fitted to mean-centred observed transit times by least squares, with an L2
    regularisation strength of ``penalty``. Each effect is within ``tolerance`` days of its optimum
    given all the others.
    """
    total_parcels = F.sum("parcels")
    total_days = F.sum("days")
    routes = materialize(
        shipments.filter(col("date_source") == "observed")
        .groupBy("customer_id", col("carrier_name").alias("carrier"), "warehouse_id")
        .agg(count("*").alias("parcels"), F.sum("delivery_days").alias("days"))
        .withColumn("warehouse", col("warehouse_id").cast("string"))
    )
    num_partitions = max(len(routes.inputFiles()), 1)
    summary_aggs = total_parcels.alias("shipment_count"), (
        total_days / total_parcels
    ).alias("mean_days")
    unpivoted = routes.unpivot(
        ["parcels", "days"], list(_SHARED_FACTORS), "factor", "member_label"
    )
    levels = add_surrogate_keys(
        unpivoted.groupBy("factor", "member_label").agg(*summary_aggs), "slot", 0
    )
    num_levels, global_mean = levels.agg(
        count("*"),
        F.sum(col("mean_days") * col("shipment_count")) / F.sum("shipment_count"),
    ).first()
    for factor in _SHARED_FACTORS:
        slots = levels.filter(col("factor") == factor).select("member_label", "slot")
        routes = routes.join(
            broadcast_if_small(slots.toDF(factor, f"{factor}_slot"), num_levels), factor
        )

    def add_explained_days(effects: DataFrame, df: DataFrame) -> DataFrame:
        for factor in _SHARED_FACTORS:
            effect_lookup = broadcast_if_small(
                effects.toDF(f"{factor}_slot", f"{factor}_effect"), num_levels
            )
            df = lookup(df, effect_lookup, f"{factor}_slot")
        combined_effect = col("carrier_effect") + col("warehouse_effect")
        return df.withColumn("explained", col("parcels") * combined_effect)

    def matvec(effects: DataFrame) -> DataFrame:
        residuals = _partial_out_customer_effects(
            add_explained_days(effects, cached), col("explained"), penalty
        )
        return residuals.union(effects.select("slot", penalty * effects[1]))

    centred_days = col("days") - col("parcels") * lit(global_mean)
    # Partition and sort by customer once, so each iteration shuffles only small aggregates.
    cached = routes.drop(*_SHARED_FACTORS).repartition(num_partitions, "customer_id")
    cached = cached.sortWithinPartitions("customer_id").persist()
    try:
        diagonal = levels.select("slot", col("shipment_count") + penalty)
        rhs = _partial_out_customer_effects(cached, centred_days, penalty)
        shared_effects = solve_conjugate_gradient(matvec, rhs, diagonal, tolerance)
    finally:
        cached.unpersist()

    customer_effect = F.sum(centred_days - col("explained")) / (total_parcels + penalty)
    label = col("customer_id").cast("string").alias("member_label")
    customers = (
        add_explained_days(shared_effects, routes)
        .groupBy(lit("customer").alias("factor"), label)
        .agg(*summary_aggs, customer_effect.alias("effect_days"))
    )
    return union_tables(
        [
            levels.join(shared_effects.toDF("slot", "effect_days"), "slot").drop(
                "slot"
            ),
            customers,
        ]
    )


def solve_conjugate_gradient(
    matvec: Callable[[DataFrame], DataFrame],
    rhs: DataFrame,
    diagonal: DataFrame,
    tolerance: float,
) -> DataFrame:
    """Solve ``matvec(x) = rhs`` by conjugate gradient, with ``diagonal`` as the preconditioner.

    Stops once every residual divided by its diagonal entry is within ``tolerance``. A vector is a
    DataFrame with a ``slot`` index and one value column. In ``rhs`` and the output of ``matvec``,
    a slot may have multiple rows, which are summed.
    """
    solution = col("solution")
    residual = col("residual")
    direction = col("direction")
    product = col("image")
    inv_diagonal = 1 / col("diagonal")
    state = _combine_vectors(
        diagonal.toDF("slot", "diagonal"), rhs.toDF("slot", "residual")
    )
    state = state.withColumns(
        {"solution": lit(0.0), "direction": inv_diagonal * residual}
    )
    while True:
        state = _combine_vectors(
            state, matvec(state.select("slot", direction)).toDF("slot", "image")
        )
        max_residual, curvature, residual_norm_sq, cross_term, product_norm_sq = (
            state.agg(
                F.max(F.abs(inv_diagonal * residual)),
                F.sum(direction * product),
                F.sum(inv_diagonal * residual * residual),
                F.sum(inv_diagonal * residual * product),
                F.sum(inv_diagonal * product * product),
            ).first()
        )
        if max_residual is None or max_residual <= tolerance:
            return state.select("slot", solution)
        alpha = residual_norm_sq / curvature
        beta = max(
            1 - alpha * (2 * cross_term - alpha * product_norm_sq) / residual_norm_sq,
            0.0,
        )
        state = (
            state.withColumns(
                {
                    "solution": solution + alpha * direction,
                    "residual": residual - alpha * product,
                }
            )
            .withColumn("direction", inv_diagonal * residual + beta * direction)
            .drop("image")
        )


def _combine_vectors(vectors: DataFrame, terms: DataFrame) -> DataFrame:
    combined = union_tables([vectors, terms])
    sums = (F.sum(name).alias(name) for name in combined.columns[1:])
    return materialize(combined.groupBy("slot").agg(*sums))


def _partial_out_customer_effects(
    routes: DataFrame, value: Column, penalty: float
) -> DataFrame:
    """Remove customer effects from ``value`` and key the residuals by carrier and warehouse."""
    customer_window = Window.partitionBy("customer_id")
    customer_effect = F.sum(value).over(customer_window) / (
        F.sum("parcels").over(customer_window) + penalty
    )
    residuals = routes.withColumn("left", value - col("parcels") * customer_effect)
    return residuals.select(
        explode(array("carrier_slot", "warehouse_slot")).alias("slot"), "left"
    )
