"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_paths,
)


def connected_components(
    edges: DataFrame, path: str | None = None, ordered_iterations: int = 0
) -> DataFrame:
    """Return the `component` of each `node` linked to another by `edges` (columns `a` and `b`).

    Each component is labelled with an arbitrary member node. The result is materialized at `path`,
    and intermediate files are deleted.

    Each iteration maps every node to the one with the smallest hash among itself and its
    neighbours, then relabels the edges. The graph shrinks by a constant factor, so even long chains
    converge quickly, and high-degree nodes are only aggregated. Iteration stops when no edges remain.

    The first `ordered_iterations` compare node values instead of hashes. This converges immediately
    on a graph that consists mostly of stars centred on their smallest node.
    """
    with temporary_paths(edges.sparkSession, "components") as temp_paths:
        mappings = []
        edges, edge_count = _store(edges, next(temp_paths))
        while edge_count:
            mapping = _label_by_min_neighbour(
                edges, len(mappings) if len(mappings) >= ordered_iterations else None
            )
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                edges = lookup_join(
                    edges, mapping.withColumnRenamed("node", endpoint), endpoint
                )
                edges = edges.withColumn(endpoint, F.col("component")).drop("component")
            edges, edge_count = _store(edges, next(temp_paths))

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined_df = lookup_join(
                mapping, labels.toDF("component", "final"), "component"
            )
            labels = joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels, path)


def _label_by_min_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    rank_template = "0" if seed is None else f"xxhash64({seed}, {{}})"
    ranked_nodes = [
        F.expr(f"struct({rank_template.format(endpoint)} as rank, {endpoint} as node)")
        for endpoint in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_nodes).alias("least"),
    )
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _store(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, materialize to truncate lineage, and return (edges, count)."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    distinct_edges = non_loop_edges.selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    ).distinct()
    materialized_df, metrics = materialize_with_metrics(
        distinct_edges, {"edges": F.count("*")}, path
    )
    return materialized_df, metrics["edges"]
