"""Connected components of a graph, by randomised contraction.

In each iteration, every node is merged into the node with the lowest hash among itself and its
neighbours. The graph shrinks by a constant fraction per iteration, regardless of topology or id
order, so even a long chain converges in a logarithmic number of progressively smaller iterations.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from freightstar.operators.joins import lookup
from freightstar.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the id of one of its nodes.

    ``edge_list`` holds undirected edges as two integer columns. Nodes with only self-loops are
    excluded. Each iteration is materialized to truncate the lineage.
    """
    edges = materialize(_normalize_edges(edge_list.toDF("node", "other")))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, step=len(mappings)))
        mappings.append(mapping)
        for _ in ("one end", "the other"):
            edges = (
                lookup(edges, mapping, "node")
                .select("other", "component")
                .toDF("node", "other")
            )
        edges = materialize(_normalize_edges(edges))

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup(mapping, labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    endpoints = array("node", "other")
    return (
        edges.withColumn("candidate", explode(endpoints))
        .select(explode(endpoints).alias("node"), "candidate")
        .groupBy("node")
        .agg(min_by("candidate", xxhash64("candidate", lit(step))).alias("component"))
    )
