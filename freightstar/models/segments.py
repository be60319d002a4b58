"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from freightstar.functions.numbers import clip_lower, money_sum
from freightstar.operators.time_series import get_min_max
from freightstar.rules import DEFAULT_SEED
from freightstar.sources.scratch import materialize

_CELLS_PER_DEVIATION = 10


def cluster_customers_by_rfm(
    orders: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return RFM metrics and ``cluster_no`` (1 is highest revenue) for each customer with orders.

    K-means runs on the log-transformed, standardised metrics. It trains on the weighted centroids
    of a fine grid, so every customer contributes without being scanned on each iteration.
    """
    totals = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    as_of_date = get_min_max(totals, "last_order")[1]
    recency = datediff(lit(as_of_date), "last_order").alias("recency_days")
    customers = totals.select("customer_id", recency, "order_count", "revenue")
    single_cluster = customers.withColumn("cluster_no", lit(1))
    if as_of_date is None:
        return single_cluster

    log_metrics = [
        log1p(clip_lower(name)) for name in ("recency_days", "order_count", "revenue")
    ]
    features = _standardise(customers, log_metrics)
    grid_cells = materialize(
        customers.groupBy(*(floor(value * _CELLS_PER_DEVIATION) for value in features))
        .agg(array(*map(avg, features)).alias("centre"), count("*").alias("weight"))
        .select(array_to_vector(col("centre")).alias("features"), "weight")
    )
    if grid_cells.count() == 1:
        return single_cluster
    model = KMeans(k=num_clusters, seed=seed, weightCol="weight", tol=0.01).fit(
        grid_cells
    )

    revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=revenues.__getitem__, reverse=True
    )
    cluster_no = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    with_features = customers.withColumn("features", array_to_vector(array(*features)))
    clustered = model.transform(with_features)
    return clustered.select(*customers.columns, cluster_no.alias("cluster_no"))


def _standardise(df: DataFrame, columns: list[Column]) -> list[Column]:
    moments = df.agg(
        *(struct(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    return [
        (column - mean) / (stddev if stddev > 1e-12 else 1.0)
        for column, (mean, stddev) in zip(columns, moments, strict=True)
    ]
