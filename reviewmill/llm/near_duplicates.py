"""Near-duplicate document detection using SetSketch LSH banding and exact Jaccard verification.

1. Sketch every text. Documents with identical shingle sets are collapsed to one representative.
2. Representatives that match on a band of registers share an LSH bucket. Buckets with the same
   minimum id overlap heavily, so they are merged into one neighbourhood.
3. Compare pairs within each neighbourhood by band match, then likelihood, then exact Jaccard
   similarity. Tasks skip pairs that are already connected and emit at most one edge per member.
4. A neighbourhood too large for one task is first compared in overlapping blocks, which connects
   most of it in linear time. Only the members outside its largest component are then compared with
   all other members, tile by tile, so no edge that could merge two components is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    substring,
    when,
    xxhash64,
)

from reviewmill.llm.batches import (
    ROW_BYTES,
    TEXT_CHUNK_BYTES,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_texts,
    limit_batch_bytes,
    find_run_offsets,
    chunk_by_text_bytes,
    chunk_by_group,
)
from reviewmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from reviewmill.llm.documents import select_texts_with_id, drop_rejected
from reviewmill.llm.hashing import lookup_indices, shingle_sets
from reviewmill.llm.setsketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    JointEstimate,
    band_width,
    compute_sketches,
)
from reviewmill.llm.tiles import block_count, assign_block, explode_blocks, make_tile_id
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import materialise_lookup, stage
from reviewmill.settings import SHUFFLE_PARTITIONS

SKETCH_SCHEMA = """
    doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, registers binary
"""
# Shingles per block, and a minimum document weight that limits a block to 128 documents.
BLOCK_SHINGLES = 2**19
MIN_SHINGLES = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check the threshold in integer arithmetic, so a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept.
    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null
    id are dropped; rows with a duplicate id each get an output row, in the same component.
    ``block_shingles`` bounds task memory and does not affect the result.
    """
    limit_batch_bytes(documents.sparkSession)
    texts = select_texts_with_id(documents).withColumn("text_hash", xxhash64("text"))
    sketches = stage(
        texts.mapInArrow(partial(_sketch_texts, similarity), SKETCH_SCHEMA)
    )
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "registers")).alias(
        "first"
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest").agg(first_doc)
    representatives = stage(by_digest.select("set_digest", "first.*"))
    parents = representatives.select("set_digest", col("doc_id").alias("parent"))
    duplicate_edges = join_lookup(sketches, parents, ["set_digest"], "inner").select(
        col("doc_id").alias("node"), "parent"
    )

    members = stage(
        _build_lsh_neighbourhoods(representatives, band_width(similarity.threshold))
    )
    find_edges = partial(
        _compare_tiles, similarity, _select_candidates(texts, representatives, members)
    )
    n_blocks = block_count(F.sum("weight"), block_shingles).alias("blocks")
    oversized = materialise_lookup(
        members.groupBy("anchor").agg(n_blocks).filter("blocks > 1")
    )
    roots = connected_components(
        duplicate_edges.union(find_edges(_build_initial_tiles(members, oversized)))
    )
    if not oversized.isEmpty():
        oversized_members = members.join(oversized, "anchor", "left_semi")
        new_edges = stage(
            find_edges(_build_remaining_tiles(oversized_members, roots, block_shingles))
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges))
    result = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are dropped.
    """
    keep_flags = stage(
        find_near_duplicates(documents, similarity).select("doc_id", "kept")
    )
    retained = drop_rejected(documents, keep_flags)
    duplicate_ids = materialise_lookup(
        keep_flags.filter("kept").groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return retained
    same_id = retained["doc_id"] == duplicate_ids["doc_id"]
    deduplicated = retained.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return retained.join(duplicate_ids, same_id, "left_anti").union(deduplicated)


def _build_lsh_neighbourhoods(representatives: DataFrame, width: int) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``weight`` for members of non-singleton LSH buckets."""
    band_bytes = width * REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(NUM_REGISTERS // width)
    ]
    weight = greatest("n_shingles", lit(MIN_SHINGLES)).alias("weight")
    entries = representatives.select(
        "doc_id", weight, explode(array(*band_hashes)).alias("bucket")
    )
    anchor = F.min("doc_id").alias("anchor")
    bucket_size = count("*").alias("n")
    shared_buckets = materialise_lookup(
        entries.groupBy("bucket").agg(anchor, bucket_size).filter("n > 1").drop("n")
    )
    return entries.join(shared_buckets, "bucket").drop("bucket").distinct()


def _select_candidates(
    texts: DataFrame, representatives: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text and registers of each representative that belongs to a neighbourhood."""
    candidate_ids = materialise_lookup(members.select("doc_id").distinct())
    join_keys = ["doc_id", "text_hash"]
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(
        join_keys
    )
    candidate_sketches = representatives.join(candidate_ids, "doc_id", "left_semi")
    return stage(
        candidate_texts.join(candidate_sketches, join_keys).select(
            "doc_id", "text", "registers"
        )
    )


def _build_initial_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Use one tile per small neighbourhood; hash each member of an oversized one to two blocks."""
    n_blocks = coalesce(2 * col("blocks"), lit(1))
    block_ids = array_distinct(
        array(*[assign_block("doc_id", n_blocks, seed) for seed in (1, 2)])
    )
    assigned = members.join(oversized, "anchor", "left").withColumn(
        "block", explode(block_ids)
    )
    tile = make_tile_id("anchor", col("block"), col("block"))
    return assigned.select(tile, "block", "doc_id", col("doc_id").alias("component_id"))


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles pairing members outside a neighbourhood's largest component with all others.

    Neighbourhoods that share the same largest component (the ``bulk`` column) are merged.
    """
    labelled = stage(_with_component(members, roots))
    component_sizes = labelled.groupBy("anchor", "component_id").count()
    largest = max_by("component_id", struct("count", "component_id")).alias("bulk")
    largest_components = materialise_lookup(
        component_sizes.groupBy("anchor").agg(largest)
    )
    merged = stage(
        labelled.join(largest_components, "anchor").drop("anchor").distinct()
    )

    is_outside = col("component_id") != col("bulk")
    block_counts = [
        block_count(F.sum(when(condition, col("weight"))), block_shingles).alias(name)
        for name, condition in (("outer", is_outside), ("inner", ~is_outside))
    ]
    n_outer, n_inner = col("outer"), col("inner")
    inner_block = n_outer + assign_block("doc_id", n_inner)
    block = when(is_outside, assign_block("doc_id", n_outer)).otherwise(inner_block)
    assigned = (
        merged.join(
            materialise_lookup(
                merged.groupBy("bulk").agg(*block_counts).filter(n_outer > 0)
            ),
            "bulk",
        )
        .withColumn("block", block)
        .withColumn(
            "other",
            explode_blocks(when(is_outside, n_outer + n_inner).otherwise(n_outer)),
        )
    )
    tile = make_tile_id("bulk", col("block"), col("other"))
    return assigned.select(tile, "block", "doc_id", "component_id")


def _compare_tiles(
    similarity: SimilarityConfig, candidates: DataFrame, tiles: DataFrame
) -> DataFrame:
    n_partitions = SHUFFLE_PARTITIONS.of(tiles.sparkSession)
    partitioned = tiles.join(candidates, "doc_id").repartition(n_partitions, "tile")
    ordered = partitioned.sortWithinPartitions("tile", "block", "doc_id")
    return ordered.mapInArrow(partial(_find_tile_edges, similarity), EDGE_SCHEMA)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _sketch_texts(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "registers": to_binary_array(
                    compute_sketches(sets).ravel(),
                    np.arange(len(sets) + 1) * NUM_REGISTERS,
                ),
            }
        )


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES

    for chunk in chunk_by_group(batches, "tile", estimate_row_bytes, TEXT_CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        registers = (
            flatten_texts(chunk["registers"])[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, NUM_REGISTERS)
        )
        blocks = chunk["block"].to_numpy()
        old_components = chunk["component_id"].to_numpy()
        new_components = old_components.copy()
        for start, end in pairwise(find_run_offsets(chunk["tile"].to_numpy()).tolist()):
            tile = slice(start, end)
            _union_similar_members(
                similarity,
                sets[tile],
                registers[tile],
                blocks[tile],
                new_components[tile],
            )
        yield spanning_forest_edges(old_components, new_components)


def _union_similar_members(
    similarity: SimilarityConfig,
    sets: list[np.ndarray],
    registers: np.ndarray,
    blocks: np.ndarray,
    components: np.ndarray,
) -> None:
    """Merge the components of matching members of one tile in place. Input is sorted by block."""
    width = band_width(similarity.threshold)
    sizes = np.array([len(shingles) for shingles in sets])
    banded_registers = np.ascontiguousarray(
        registers[:, : NUM_REGISTERS // width * width]
    )
    bands = banded_registers.view(f"S{width * REGISTER_DTYPE.itemsize}")
    second_block_start = int(np.argmax(blocks))
    for i in range(second_block_start or len(sets) - 1):
        others = np.arange(second_block_start or i + 1, len(sets))
        others = others[components[others] != components[i]]
        others = others[(bands[others] == bands[i]).any(axis=1)]
        if len(others):
            estimate = JointEstimate(
                registers[i], sizes[i], registers[others], sizes[others]
            )
            others = others[estimate.may_reach(similarity.threshold)]
        if len(others):
            is_shared = (
                lookup_indices(sets[i], np.concatenate([sets[j] for j in others])) >= 0
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            matches = others[
                similarity.is_reached(n_shared, sizes[i] + sizes[others] - n_shared)
            ]
            components[np.isin(components, components[matches])] = components[i]
