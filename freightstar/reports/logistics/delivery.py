"""Transit time and on-time delivery metrics.

Shipments with repaired dates are included, and their imputed transit times always meet the targets.
``compute_repair_bias`` shows how much this inflates the on-time rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_from_unix_date,
    element_at,
    grouping_id,
    inline,
    least,
    lit,
    struct,
    unix_date,
)

from freightstar.functions.draws import DeterministicRandom
from freightstar.functions.numbers import percent, safe_divide
from freightstar.functions.text import normalize_region
from freightstar.operators.ordering import top_per_group
from freightstar.operators.quantiles import with_quantile
from freightstar.operators.time_series import accumulate_deltas
from freightstar.rules import DEFAULT_SEED
from freightstar.sources.scratch import materialize


def compute_on_time_rate(
    shipments: DataFrame, group_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return shipment count, on-time count, on-time percentage and any ``extra_aggs`` per group."""
    counts = shipments.groupBy(*group_cols).agg(
        count("*").alias("shipment_count"),
        F.sum("on_time_flag").alias("on_time_count"),
        *extra_aggs
    )
    return counts.withColumn("on_time_pct", percent("on_time_count", "shipment_count"))


def compute_repair_bias(shipments: DataFrame) -> DataFrame:
    """Return the on-time rate by region and date source, with each region's overall rate."""
    region_window = Window.partitionBy("region")
    region_rate = percent(
        F.sum("on_time_count").over(region_window),
        F.sum("shipment_count").over(region_window),
    )
    rates_by_source = compute_on_time_rate(shipments, ["region", "date_source"])
    return rates_by_source.withColumn("region_on_time_pct", region_rate)


def scorecard(shipments: DataFrame) -> DataFrame:
    """Return volume, late count, and mean and p90 transit days by carrier, warehouse and both.

    Shipments are aggregated once into a histogram of whole days. All three grains, including their
    exact percentiles, are derived from that histogram.
    """
    route_cols = ("carrier_name", "warehouse_id")
    histogram = compute_on_time_rate(shipments, [*route_cols, "delivery_days"])
    grouping_sets = [
        ["delivery_days", *cols]
        for cols in (route_cols, route_cols[:1], route_cols[1:])
    ]
    grain = element_at(
        lit(["both", "carrier", "warehouse"]), grouping_id().cast("int") + 1
    )
    rollup_df = histogram.groupingSets(grouping_sets, "delivery_days", *route_cols).agg(
        grain.alias("grain"),
        F.sum("shipment_count").alias("parcels"),
        F.sum("on_time_count").alias("on_time"),
    )
    group_cols = ["grain", *route_cols]
    shipment_count = col("parcels")
    return (
        with_quantile(
            rollup_df, group_cols, "delivery_days", "parcels", 0.9, "p90_days"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(shipment_count).alias("shipment_count"),
            F.sum(shipment_count - col("on_time")).alias("late_count"),
            safe_divide(
                F.sum(shipment_count * col("delivery_days")), F.sum(shipment_count)
            ).alias("mean_days"),
            F.max("p90_days").alias("p90_days"),
        )
    )


def summarize_lanes(shipments: DataFrame) -> DataFrame:
    """Transit from each warehouse to each customer country, marking lanes that cross regions."""
    group_cols = ["warehouse_id", "warehouse_region", "country", "region"]
    return compute_on_time_rate(
        shipments, group_cols, avg("delivery_days").alias("mean_days")
    ).select(
        "warehouse_id",
        "country",
        (normalize_region("warehouse_region") != col("region")).alias("cross_region"),
        "shipment_count",
        "mean_days",
        "on_time_pct",
    )


def count_in_transit(shipments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count shipments in transit per group and day, from ship date to the day before delivery."""

    def build_delta(day: Column, in_transit_delta: int, departed_delta: int) -> Column:
        return struct(
            day.alias("day"),
            (col("parcels") * in_transit_delta).alias("in_transit_count"),
            (col("parcels") * departed_delta).alias("departed_count"),
        )

    ship_day = unix_date("ship_date")
    delivery_day = unix_date("delivery_date")
    events = array(
        build_delta(ship_day, 1, 1),
        build_delta(ship_day + 1, 0, -1),
        build_delta(delivery_day, -1, 0),
    )
    deltas = (
        shipments.filter(delivery_day > ship_day)
        .groupBy(*group_cols, "ship_date", "delivery_date")
        .agg(count("*").alias("parcels"))
        .select(*group_cols, inline(events))
    )
    return (
        accumulate_deltas(deltas, group_cols, "day")
        .filter(col("in_transit_count") > 0)
        .withColumn("day", date_from_unix_date("day"))
        .withColumnRenamed("day", "transit_date")
    )


def sample_for_audit(
    shipments: DataFrame, size: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample stratified by warehouse, with sampling weights."""
    population = materialize(
        shipments.select("warehouse_id", "shipment_id", "on_time_flag")
    )
    strata = population.groupBy("warehouse_id").agg(count("*").alias("stratum_size"))
    randomized_df = population.withColumn(
        "lot", DeterministicRandom(seed, "shipment_id").unit("audit")
    )
    sampled_df = top_per_group(
        randomized_df, ["warehouse_id"], ["lot", "shipment_id"], size, "draw_no"
    )
    return sampled_df.join(strata, "warehouse_id").select(
        "warehouse_id",
        "draw_no",
        "shipment_id",
        "on_time_flag",
        "stratum_size",
        safe_divide("stratum_size", least("stratum_size", lit(size))).alias(
            "sample_weight"
        ),
    )
