"""Connected components of an edge list, using hooking and pointer jumping (Liu & Tarjan 2019)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import stage

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, the smallest node reachable from it.

    Input and output use ``EDGE_SCHEMA``. Roots have no output row. Each iteration redirects the
    edge from a node to its minimum parent to that parent's own minimum parent, and hooks the node's
    other parents onto the minimum one. The edge count never grows and only min/max aggregates are
    used, so no single task has to process all the edges of a large component.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    edges = stage(_orient_edges(input_edges, node, parent, lit(True)))
    while not edges.filter("moved").isEmpty():
        min_parents_df = edges.groupBy("node").agg(F.min(parent).alias("lowest"))
        with_min_parent_df = join_lookup(edges, min_parents_df, ["node"])
        with_grandparent_df = join_lookup(
            with_min_parent_df, min_parents_df.toDF("parent", "above"), ["parent"]
        )
        src = when(parent == min_parent, node).otherwise(min_parent)
        has_changed = (parent != min_parent) | col("above").isNotNull()
        edges = stage(
            _orient_edges(
                with_grandparent_df, src, coalesce("above", parent), has_changed
            )
        )
    return edges.filter(node != parent).drop("moved")


def spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a task's local edges to one per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, has_changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller and deduplicate them.

    Existing self-loops are dropped; newly created ones are kept for this iteration only.
    """
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    non_loop_edges = edges.filter(col("node") != col("parent"))
    return non_loop_edges.groupBy(*endpoints).agg(F.max(has_changed).alias("moved"))
