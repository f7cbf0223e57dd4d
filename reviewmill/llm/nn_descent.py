"""Near-duplicate embedding detection using NN-descent (Dong, Charikar & Li 2011).

Each vector keeps a list of its nearest known neighbours. A neighbour's neighbour is likely to be
close too, so each iteration runs a local join: vectors that point to or from the same pivot are
compared, and the lists are updated with closer neighbours. Vectors in the same random-hyperplane
LSH cell are also compared, which initialises the lists and helps them escape local optima.

An edge (or link) is a pair whose cosine similarity reaches the threshold. A list that contains only
edges is saturated, and its capacity is doubled until it has room, so edges are never evicted. To
limit the work, a vector does not use all of its edges as pivots, only the one with the minimum
hash, which groups its whole cluster together. Once the edge count converges, recall is audited on a
sample by brute force, and iteration continues if it is too low. The sample grows until it has
enough edges for an estimate, so all pairs are compared in a table with very few edges.

Identical vectors are collapsed into one node with a count. Distinct vectors in a clique still each
list all the others, so time and space for such a cluster grow with its number of edges.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    get,
    greatest,
    lit,
    log2,
    reduce,
    struct,
    transform,
    try_add,
    xxhash64,
    zeroifnull,
)

from reviewmill.llm.batches import (
    Arrays,
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    coalesce_arrays,
    offsets_to_segment_ids,
    find_run_offsets,
    split_by_weight,
    chunk_by_group,
)
from reviewmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from reviewmill.llm.hashing import mixed
from reviewmill.llm.tiles import block_count, assign_block, explode_blocks, make_tile_id
from reviewmill.llm.vectors import is_finite, l2_normalise
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import materialise_lookup, stage
from reviewmill.settings import SHUFFLE_PARTITIONS

log = logging.getLogger(__name__)

# Sorted by descending similarity, so the first ``n_linked`` entries are the edges. ``counts`` holds
# the number of identical vectors that each neighbour represents.
NEIGHBOUR_LIST_SCHEMA = """
    vec_id bigint, n_linked bigint,
    neighbours array<bigint>, cosines array<double>, counts array<bigint>
"""
# Per-task chunk sizes: cosine similarities computed at once, and list entries sorted at once.
COMPARE_CHUNK_PAIRS = 2**20
MERGE_CHUNK_ENTRIES = 2**19


@dataclass(frozen=True)
class NNDescentConfig:
    """The minimum cosine similarity for an edge (``threshold``) and search tuning parameters."""

    threshold: float = 0.93
    list_size: int = 8
    # Random LSH partitions for initialisation and per iteration, and the target vectors per cell.
    first_partitions: int = 16
    later_partitions: int = 4
    cell_size: int = 96
    # A task compares at most two blocks of about this many vectors.
    block_size: int = 256
    # The search has converged when an iteration grows the edge count by at most this fraction.
    settled_growth: float = 0.001
    # Audit blocks of ``audit_size`` vectors until ``audit_linked`` of them have a true edge.
    audit_size: int = 2048
    audit_linked: int = 100
    target_recall: float = 0.99
    max_iterations: int = 20


def find_similar_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Only vectors with the same ``label`` and dimension are compared. A vector matches nothing if it
    is unlabelled, null, empty or zero, or has a null or non-finite element. ``component_id`` is the
    minimum id in the connected component, and that vector is kept. Rows with a null id are dropped.
    Rows with a duplicate id use the first vector in sort order, and each gets an output row.
    ``audited_recall`` is null if no two distinct vectors match, as there are no edges to miss.
    """
    with_id = embeddings.filter(col("vec_id").isNotNull())
    rows = with_id.select(col("vec_id").cast("long"), "label", "embedding")
    points, id_to_point = _deduplicate_vectors(rows)
    graph, recall = build_neighbour_graph(points, descent)
    roots = connected_components(
        graph.filter("n_linked > 0").mapInArrow(_extract_edges, EDGE_SCHEMA)
    )

    counts = F.slice("counts", 1, col("n_linked").cast("int"))
    degrees = graph.select(
        "vec_id", reduce(counts, lit(0).cast("long"), try_add).alias("n")
    )
    per_point = (
        points.join(degrees, "vec_id", "left")
        .join(roots.toDF("vec_id", "root"), "vec_id", "left")
        .select(
            col("vec_id").alias("point"),
            (col("copies") - 1 + zeroifnull("n")).alias("n_links"),
            coalesce("root", "vec_id").alias("root"),
        )
    )
    joined = rows.join(join_lookup(id_to_point, per_point, ["point"]), "vec_id", "left")
    component_id = coalesce("root", "vec_id")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def build_neighbour_graph(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the neighbour lists (``NEIGHBOUR_LIST_SCHEMA``) and the recall of the last audit."""
    levels = greatest(ceil(log2(F.count("*") / descent.cell_size)), lit(0))
    with_levels = points.join(
        materialise_lookup(points.groupBy("space").agg(levels.alias("levels"))), "space"
    )

    def assign_cells(count: int, seed: int) -> DataFrame:
        return with_levels.mapInArrow(
            partial(_assign_lsh_cells, count, seed), "vec_id bigint, group bigint"
        )

    unbounded = points.withColumn("floor", lit(float("-inf")))
    graph = _merge_neighbour_lists(
        _propose_neighbours(
            unbounded, assign_cells(descent.first_partitions, 0), descent
        ),
        descent,
    )
    totals = _count_edges(graph)
    for iteration in range(1, descent.max_iterations + 1):
        lower_bounds = graph.select(
            "vec_id", get("cosines", descent.list_size - 1).alias("floor")
        )
        bounded = points.join(lower_bounds, "vec_id", "left").fillna(
            {"floor": float("-inf")}
        )
        new_cells = assign_cells(descent.later_partitions, iteration)
        groups = _build_local_join_groups(graph, descent, iteration).union(new_cells)
        graph = _merge_neighbour_lists(
            graph.union(_propose_neighbours(bounded, groups, descent)), descent
        )
        previous_totals = totals
        totals = _count_edges(graph)
        if (totals <= previous_totals * (1 + descent.settled_growth)).all():
            recall = audit(points, graph, descent, iteration)
            if recall is None or recall >= descent.target_recall:
                return graph, recall
    recall = audit(points, graph, descent, 0)
    log.warning(
        "Stopped after %d iterations at a recall of %s", descent.max_iterations, recall
    )
    return graph, recall


def audit(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig, seed: int
) -> float | None:
    """Estimate mean per-vector recall from a sample. Return None if there are no true edges."""
    # This hash of a single long is collision-free, so it is safe to use for keyset pagination.
    remaining = hashed = points.drop("copies").withColumn(
        "ticket", xxhash64("vec_id", lit(seed))
    )
    recall_sum, n_with_edges = 0.0, 0
    while len(
        sample := remaining.orderBy("ticket").limit(descent.audit_size).toArrow()
    ):
        *columns, sort_keys = (column.combine_chunks() for column in sample.columns)
        block_sum, block_with_edges = _audit_block_recall(
            points, graph, descent, _to_numpy_arrays(*columns)
        )
        recall_sum = recall_sum + block_sum
        n_with_edges = n_with_edges + block_with_edges
        if n_with_edges >= descent.audit_linked or len(sample) < descent.audit_size:
            break
        remaining = hashed.filter(col("ticket") > pc.max(sort_keys).as_py())
    return recall_sum / n_with_edges if n_with_edges else None


def _audit_block_recall(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig, block: Arrays
) -> tuple[float, int]:
    """Return the summed recall and count of sampled vectors with a true edge, by brute force."""
    broadcast_sample = points.sparkSession.sparkContext.broadcast(block)

    def count_true_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        ids, spaces, unit_vectors = broadcast_sample.value
        degrees = np.zeros(len(ids), np.int64)
        step = COMPARE_CHUNK_PAIRS // max(1, len(ids)) + 1
        for batch in batches:
            for start in range(0, len(batch), step):
                other_ids, other_spaces, other_vectors = _to_numpy_arrays(
                    *batch[start : start + step].columns
                )
                dim = min(unit_vectors.shape[1], other_vectors.shape[1])
                is_similar = (
                    unit_vectors[:, :dim] @ other_vectors[:, :dim].T
                    >= descent.threshold
                )
                is_comparable = (spaces[:, None] == other_spaces) & (
                    ids[:, None] != other_ids
                )
                degrees += (is_similar & is_comparable).sum(axis=1)
        yield pa.record_batch({"vec_id": ids[degrees > 0], "n": degrees[degrees > 0]})

    partial_counts = points.drop("copies").mapInArrow(
        count_true_edges, "vec_id bigint, n bigint"
    )
    ground_truth = partial_counts.groupBy("vec_id").agg(F.sum("n").alias("n"))
    recall = zeroifnull("n_linked") / col("n")
    totals = (
        ground_truth.join(graph, "vec_id", "left")
        .agg(zeroifnull(F.sum(recall)), F.count("*"))
        .first()
    )
    broadcast_sample.destroy()
    return tuple(totals)


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors with a ``copies`` count, and an id-to-``point`` mapping."""
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    space = xxhash64("label", F.size("embedding")).alias("space")
    first_vector = F.min(struct(space, "embedding")).alias("first")
    labelled = rows.filter(is_valid & col("label").isNotNull())
    valid = stage(
        labelled.groupBy("vec_id").agg(first_vector).select("vec_id", "first.*")
    )
    dedup_keys = ["space", "embedding"]
    aggregates = F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    points = stage(
        valid.groupBy(*dedup_keys)
        .agg(*aggregates)
        .select("vec_id", *dedup_keys, "copies")
    )
    point_ids = points.select(*dedup_keys, col("vec_id").alias("point"))
    return points, join_lookup(valid, point_ids, dedup_keys).select("vec_id", "point")


def _build_local_join_groups(
    graph: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Assign each vector, its nearest neighbours and its reverse neighbours to one ``group``."""
    vec_id = col("vec_id")
    nearest = F.slice("neighbours", 1, descent.list_size)
    cluster = array_append(
        F.slice("neighbours", 1, col("n_linked").cast("int")), vec_id
    )
    min_hash = array_min(transform(cluster, lambda member: xxhash64(member, lit(seed))))
    pairs = graph.select(vec_id, explode(array_append(nearest, vec_id)).alias("other"))
    outgoing = pairs.select(vec_id, xxhash64("other", lit(seed)).alias("group"))
    incoming = pairs.select("other", xxhash64(vec_id, lit(seed)))
    return outgoing.union(incoming).union(graph.select(vec_id, min_hash)).distinct()


def _propose_neighbours(
    points: DataFrame, groups: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Find each vector's edges and nearest neighbours above its ``floor`` within each group."""
    groups = stage(groups)
    n_partitions = SHUFFLE_PARTITIONS.of(points.sparkSession)
    n_blocks = block_count(F.count("*"), descent.block_size).alias("blocks")
    oversized = materialise_lookup(
        groups.groupBy("group").agg(n_blocks).filter("blocks > 1")
    )
    assigned = (
        groups.join(oversized, "group", "left")
        .fillna({"blocks": 1})
        .withColumn("block", assign_block("vec_id", col("blocks")))
        .withColumn("other", explode_blocks(col("blocks")))
        .select("vec_id", "block", make_tile_id("group", col("block"), col("other")))
    )
    tiles = assigned.join(points.drop("space"), "vec_id").repartition(
        n_partitions, "tile"
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        partial(_compare_tiles, descent), NEIGHBOUR_LIST_SCHEMA
    )


def _merge_neighbour_lists(
    neighbour_lists: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    partitioned = neighbour_lists.repartition(
        SHUFFLE_PARTITIONS.of(neighbour_lists.sparkSession), "vec_id"
    )
    ordered = partitioned.sortWithinPartitions("vec_id")
    return stage(ordered.mapInArrow(partial(_merge, descent), NEIGHBOUR_LIST_SCHEMA))


def _count_edges(graph: DataFrame) -> np.ndarray:
    """Count edges and vectors with an edge, so one dense cluster cannot mask growth elsewhere."""
    totals = zeroifnull(F.sum("n_linked")), count_if(col("n_linked") > 0)
    return np.array(graph.agg(*totals).first())


def _to_numpy_arrays(ids: pa.Array, spaces: pa.Array, vectors: pa.Array) -> Arrays:
    return ids.to_numpy(), spaces.to_numpy(), l2_normalise(vectors)


def _assign_lsh_cells(
    count: int, seed: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Assign each vector a cell in ``count`` partitions of its space, one hyperplane per level."""
    for batch in filter(len, batches):
        unit_vectors = l2_normalise(batch["embedding"])
        levels = batch["levels"].to_numpy()
        spaces = batch["space"].to_numpy()
        bits = 1 << np.arange(levels.max())
        for partition in range(count):
            hyperplanes = np.random.default_rng([seed, partition]).normal(
                size=(unit_vectors.shape[1], 64)
            )
            signatures = (unit_vectors @ hyperplanes[:, : len(bits)] > 0) @ bits & (
                (1 << levels) - 1
            )
            cells = mixed(signatures, mixed(spaces, partition)).view(np.int64)
            yield pa.record_batch({"vec_id": batch["vec_id"], "group": cells})


def _compare_tiles(
    descent: NNDescentConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def get_dimensions(rows: pa.RecordBatch) -> np.ndarray:
        return pc.list_value_length(rows["embedding"]).to_numpy()

    for rows in chunk_by_group(batches, "tile", get_dimensions, COMPARE_CHUNK_PAIRS):
        ids = rows["vec_id"].to_numpy()
        counts = rows["copies"].to_numpy()
        for src, dst, cosines in coalesce_arrays(
            _find_candidate_pairs(descent, rows), MERGE_CHUNK_ENTRIES
        ):
            yield _to_neighbour_lists(descent, ids[src], ids[dst], cosines, counts[dst])


def _find_candidate_pairs(
    descent: NNDescentConfig, rows: pa.RecordBatch
) -> Iterator[Arrays]:
    """Yield row indices and cosines of candidate pairs, batching equal-sized tiles per matmul."""
    unit_vectors = l2_normalise(rows["embedding"])
    offsets = find_run_offsets(rows["tile"].to_numpy())
    ids, blocks, lower_bounds = (
        rows[name].to_numpy() for name in ("vec_id", "block", "floor")
    )
    sizes = np.diff(offsets)
    for size in np.unique(sizes[sizes > 1]).tolist():
        tile_starts = offsets[:-1][sizes == size]
        for start, end in split_by_weight(
            np.full(len(tile_starts), size * size), COMPARE_CHUNK_PAIRS
        ):
            members = tile_starts[start:end, None] + np.arange(size)
            cosines = unit_vectors[members] @ unit_vectors[members].transpose(0, 2, 1)
            is_cross_block = blocks[members][:, :, None] != blocks[members][:, None, :]
            should_compare = is_cross_block | ~is_cross_block.any(
                axis=(1, 2), keepdims=True
            )
            cosines[
                ~should_compare | (ids[members][:, :, None] == ids[members][:, None, :])
            ] = -np.inf
            kth = max(0, size - descent.list_size)
            is_top_k = cosines >= np.partition(cosines, kth, axis=2)[:, :, [kth]]
            is_improvement = is_top_k & (cosines > lower_bounds[members][:, :, None])
            tile, src, dst = np.nonzero(is_improvement | (cosines >= descent.threshold))
            yield members[tile, src], members[tile, dst], cosines[tile, src, dst]


def _merge(descent: NNDescentConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each vector's lists and keep the top ``list_size``, doubling that while saturated."""
    for rows in chunk_by_group(batches, "vec_id", _list_lengths, MERGE_CHUNK_ENTRIES):
        neighbours, offsets = flatten_lists(rows["neighbours"])
        ids = rows["vec_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        cosines = flatten_lists(rows["cosines"])[0]
        counts = flatten_lists(rows["counts"])[0]
        order = np.lexsort((neighbours, ids))
        order = order[find_run_offsets(ids[order], neighbours[order])[:-1]]
        order = order[np.lexsort((-cosines[order], ids[order]))]
        offsets = find_run_offsets(ids[order])
        n_linked = np.diff(
            lengths_to_offsets(cosines[order] >= descent.threshold)[offsets]
        )
        capacities = np.full(len(n_linked), descent.list_size)
        while (is_saturated := n_linked >= capacities).any():
            capacities[is_saturated] *= 2
        top_k = order[
            np.arange(len(order))
            < (offsets[:-1] + capacities)[offsets_to_segment_ids(offsets)]
        ]
        yield _to_neighbour_lists(
            descent, ids[top_k], neighbours[top_k], cosines[top_k], counts[top_k]
        )


def _to_neighbour_lists(
    descent: NNDescentConfig, ids: np.ndarray, *entries: np.ndarray
) -> pa.RecordBatch:
    offsets, (neighbours, cosines, counts) = find_run_offsets(ids), entries
    return pa.record_batch(
        {
            "vec_id": ids[offsets[:-1]],
            "n_linked": np.diff(
                lengths_to_offsets(cosines >= descent.threshold)[offsets]
            ),
            "neighbours": to_list_array(neighbours, offsets),
            "cosines": to_list_array(cosines, offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _list_lengths(rows: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(rows["neighbours"]).to_numpy()


def _extract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_by_weight(_list_lengths(batch), MERGE_CHUNK_ENTRIES):
            rows = batch[start:end]
            neighbours, offsets = flatten_lists(rows["neighbours"])
            row_indices = offsets_to_segment_ids(offsets)
            edge_ends = offsets[:-1] + rows["n_linked"].to_numpy()
            is_edge = np.arange(len(row_indices)) < edge_ends[row_indices]
            yield spanning_forest_edges(
                rows["vec_id"].to_numpy()[row_indices[is_edge]], neighbours[is_edge]
            )
