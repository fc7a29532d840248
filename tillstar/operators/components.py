"""Cluster rows that share values, directly or transitively, using connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from tillstar.sources.workspace import materialize, materialize_with_metrics


def cluster_by_shared_values(
    df: DataFrame, id_col: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Add a ``cluster`` column holding the id of a representative row of each cluster.

    Two rows are linked when they have the same non-null value for any of ``match_keys``. Rows that
    share a value are linked to the one with the lowest id (the hub) rather than pairwise, so the
    number of links is linear in the number of rows.
    """
    row_values = df.select(
        id_col, posexplode(array(*match_keys)).alias("kind", "value")
    ).dropna()
    shared_values = (
        row_values.groupBy("kind", "value")
        .agg(F.min(id_col).alias("hub"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    row_hubs = materialize(
        row_values.join(materialize(shared_values), ["kind", "value"])
        .groupBy(id_col)
        .agg(F.min("hub").alias("node"), collect_set("hub").alias("hubs"))
    )
    # Map each row to its lowest hub. Only rows with several hubs (at most one per key) link hubs.
    hub_edges = row_hubs.select(col("node").alias("a"), explode("hubs").alias("b"))
    return (
        df.join(row_hubs, id_col, "left")
        .join(connected_components(hub_edges), "node", "left")
        .select(*df.columns, coalesce("component", "node", id_col).alias("cluster"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edges (``a``, ``b``), ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    lowest-hashing of itself and its neighbours, until no edges remain. Each iteration shrinks the
    graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    mappings = []
    while True:
        non_loops = edges.where(col("a") != col("b"))
        canonical = non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical.distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` that it merges into in this iteration."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            min_hash_node.alias("choice"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("choice", hash_node("choice")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their components, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(node_col, "_merged_into"), node_col, "left")
    return joined.withColumn(node_col, ifnull("_merged_into", node_col)).select(
        *df.columns
    )
