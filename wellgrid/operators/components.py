"""Find the connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import get_rows_per_task
from wellgrid.storage import checkpoint, materialize


def min_component_labels(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with its component's lowest zero-based ID, given edges ``(a[i], b[i])``."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an ``(a, b)`` edge.

    Each component is identified by one of its nodes. The graph is contracted until it fits in one
    task, following Bögeholz, Brand and Todor (2020): each iteration merges every node into its
    neighbour with the lowest hash. The number of iterations is logarithmic in the graph's size,
    regardless of its diameter.
    """
    edges = _deduplicate_edges(edges)
    contractions: list[LookupTable] = []
    while edges.count() > get_rows_per_task(edges.sparkSession):
        leaders = LookupTable(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            joined_df = leaders.join(
                edges.withColumnRenamed(endpoint, "node"), ["node"]
            )
            edges = joined_df.selectExpr(f"leader AS {endpoint}", other_endpoint)
        edges = _deduplicate_edges(edges)

    labels = _label_components_locally(edges)
    for leaders in reversed(contractions):
        node_to_leader = leaders.rows.selectExpr("node AS follower", "leader AS node")
        labelled_df = LookupTable(labels).join(node_to_leader, ["node"], "left")
        labels = labelled_df.selectExpr(
            "follower AS node", "coalesce(component, node) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    # A checkpoint would retain the join size estimate, whose digit count triples every iteration.
    return materialize(canonical_edges.distinct(), "links")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    leader = F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader")
    return candidates.groupBy("node").agg(leader)


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        labels = min_component_labels(
            len(nodes), *np.split(endpoints.indices.to_numpy(), 2)
        )
        return pa.table({"node": nodes, "component": nodes.take(labels)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )


def build_regions(
    members: DataFrame, neighbours: DataFrame, key: str = "geoid"
) -> DataFrame:
    """Group adjacent members into connected regions, each identified by its minimum key."""
    nodes = LookupTable(members.selectExpr(f"{key} AS node"))
    edges = neighbours.selectExpr(f"{key}_a AS a", f"{key}_b AS b")
    for endpoint in ("a", "b"):
        edges = nodes.join(
            edges.withColumn("node", F.col(endpoint)), ["node"], "left_semi"
        )
    labelled_df = nodes.rows.join(connected_components(edges), "node", "left")
    assignments = checkpoint(
        labelled_df.selectExpr("node", "coalesce(component, node) AS component")
    )
    regions = assignments.groupBy("component").agg(
        F.expr("min(node) AS region_id"), F.expr("count(*) AS region_size")
    )
    joined_df = LookupTable(regions).join(assignments, ["component"])
    return joined_df.selectExpr(f"node AS {key}", "region_id", "region_size")
