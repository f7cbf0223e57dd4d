"""Remove passages that also occur in an earlier document, using a depth-limited suffix radix sort.

Suffixes are sorted by their first ``window`` bytes only, most significant digit first. Suffixes
still tied at that depth are duplicate windows. The sort compares actual bytes rather than hashes,
so the result is exact.

The first radix pass is a shuffle keyed on the window's minimizer, the smallest hash of its short
substrings. Identical windows share a minimizer, just as they share a first byte. Adjacent windows
usually do too, so they can be shuffled as one text segment: about 4 bytes per suffix before
compression instead of 50. The remaining passes sort by the window's own bytes within each task.

Skewed minimizers that would overload a bucket are detected up front. Their windows are first
deduplicated map-side, and the remaining ones are partitioned by a hash of the full window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from reviewmill.llm.batches import (
    Arrays,
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_texts,
    flatten_lists,
    coalesce_arrays,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    chunk_by_text_bytes,
    chunk_by_group,
)
from reviewmill.llm.documents import select_texts_with_id
from reviewmill.llm.hashing import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    mixed,
    lookup_indices,
    scale_to_range,
)
from reviewmill.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_bucket,
    repartition_by_bucket,
    iter_bucket_payloads,
    pack_payloads,
    unpack_payload,
)
from reviewmill.operators.staging import stage
from reviewmill.settings import SHUFFLE_PARTITIONS

WINDOW_BYTES = 50
MINIMIZER_BYTES = 16
# Number of suffixes a task processes at once when sorting and computing minimizers, respectively.
BUCKET_SUFFIXES = 2**20
SCAN_CHUNK_SUFFIXES = 2**17
# Maximum windows per segment, so that the count fits in one byte.
SEGMENT_WINDOWS = 128
# Number of segments a task buffers before packing them into payloads.
PACK_CHUNK_SEGMENTS = 2**21
# Fraction of documents sampled to detect skewed minimizers. Affects partitioning, not results.
CENSUS_SHARE = 0.02
MAX_SKEWED_MINIMIZERS = 2**20

# Payload layout: the segment bytes, then each segment's document id, position and window count.
SEGMENT_DTYPES = ("u1", "<i8", "<i4", "u1")
# These are followed by the document id, start and end of each span already known to be a duplicate.
SPAN_DTYPES = ("<i8", "<i4", "<i4")
SPANS_SCHEMA = "doc_id bigint, starts array<int>, ends array<int>"
RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: int, end: int>>
"""


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the ``kept`` UTF-8 bytes and the maximal ``removed`` byte
    ranges for each row. A range may split a multi-byte character. Long texts are never truncated,
    null texts are treated as empty, and texts shorter than ``window`` are unchanged. Repeats within
    a document are ignored. Rows with a null id are dropped. Rows that share an id are treated as
    one document: they are not deduplicated against each other and all have the same ranges removed.
    """
    spark = documents.sparkSession
    texts_df = select_texts_with_id(documents)
    num_suffixes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        SHUFFLE_PARTITIONS.of(spark), ceil(num_suffixes / bucket_suffixes)
    )
    skewed_minimizers = _find_skewed_minimizers(
        texts_df, window, num_suffixes / num_buckets / 2
    )
    partitioner = _SuffixPartitioner(
        window, num_buckets, spark.sparkContext.broadcast(skewed_minimizers)
    )
    duplicates_df = repartition_by_bucket(
        texts_df.mapInArrow(partitioner.deal, PAYLOAD_SCHEMA)
    ).mapInArrow(partial(_sort_buckets, window), "doc_id bigint, start int, end int")
    sorted_df = duplicates_df.repartition("doc_id").sortWithinPartitions("doc_id")
    spans_df = stage(sorted_df.mapInArrow(_merge_spans, SPANS_SCHEMA))
    return texts_df.join(spans_df, "doc_id", "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that match another with a smaller document id.

    Each pass sorts the suffixes within their groups by as many additional bytes as fit in a 64-bit
    key alongside the group id. Groups that contain only one document are pruned immediately.
    """
    blocks = sliding_uint64(data)
    is_duplicate = np.zeros(len(starts), bool)
    candidates = np.arange(len(starts))
    group_sizes = np.array([len(starts)])
    depth = 0
    while depth < window and len(candidates):
        width = min(window - depth, (64 - (len(group_sizes) - 1).bit_length()) // 8)
        keys = blocks[starts[candidates] + depth].byteswap() >> (64 - 8 * width)
        if len(group_sizes) > 1:
            keys |= (
                np.arange(len(group_sizes), dtype=np.uint64) << (8 * width)
            ).repeat(group_sizes)
        order = np.argsort(keys, kind="stable" if depth else None)
        candidates = candidates[order]
        offsets = find_run_offsets(keys[order])
        doc_changes = np.cumsum(np.diff(doc_ids[candidates], prepend=0) != 0)
        group_sizes = np.diff(offsets)
        is_multi_doc = doc_changes[offsets[1:] - 1] > doc_changes[offsets[:-1]]
        candidates = candidates[is_multi_doc.repeat(group_sizes)]
        group_sizes = group_sizes[is_multi_doc]
        depth = depth + width
    if len(candidates):
        min_doc_ids = np.minimum.reduceat(
            doc_ids[candidates], lengths_to_offsets(group_sizes)[:-1]
        )
        is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids.repeat(group_sizes)
    return is_duplicate


@dataclass(frozen=True)
class _SuffixPartitioner:
    """First radix pass: splits texts into segments and packs them into per-bucket payloads."""

    window: int
    buckets: int
    heavy: Broadcast

    def deal(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from pack_payloads(self._parcels(batch), SEGMENT_DTYPES + SPAN_DTYPES)

    def _parcels(self, batch: pa.RecordBatch) -> Iterator[tuple[int, Arrays]]:
        (data, offsets), doc_ids = (
            flatten_texts(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        chunks = _split_by_minimizer(data, offsets, self.window)
        routed = (
            segments
            for chunk in chunks
            for segments in self._route(data, doc_ids, *chunk)
        )
        for starts, counts, rows, buckets, is_duplicate in coalesce_arrays(
            routed, PACK_CHUNK_SEGMENTS
        ):
            for bucket, indices in group_by_bucket(buckets):
                pending = indices[~is_duplicate[indices]]
                duplicates = indices[is_duplicate[indices]]
                text = data[
                    concat_ranges(starts[pending], counts[pending] + self.window - 1)
                ]
                segments = (
                    doc_ids[rows[pending]],
                    starts[pending] - offsets[rows[pending]],
                    counts[pending],
                )
                positions = starts[duplicates] - offsets[rows[duplicates]]
                spans = (
                    doc_ids[rows[duplicates]],
                    positions,
                    positions + counts[duplicates] + self.window - 1,
                )
                yield bucket, (text, *segments, *spans)

    def _route(
        self,
        data: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        rows: np.ndarray,
        minimizers: np.ndarray,
    ) -> Iterator[Arrays]:
        """Yield each segment's start, window count, row, bucket and known-duplicate flag."""
        unskewed = lookup_indices(self.heavy.value, minimizers) < 0
        buckets = scale_to_range(mixed(minimizers[unskewed]), self.buckets).astype(
            np.int32
        )
        yield starts[unskewed], counts[unskewed], rows[unskewed], buckets, np.zeros(
            len(buckets), bool
        )
        if unskewed.all():
            return
        starts = concat_ranges(starts[~unskewed], counts[~unskewed])
        rows = rows[~unskewed].repeat(counts[~unskewed])
        local_data = data[starts[0] : starts[-1] + self.window]
        local_starts = starts - starts[0]
        is_duplicate = find_duplicate_windows(
            local_data, local_starts, doc_ids[rows], self.window
        )
        partition_keys = _hash_substrings(local_data, self.window)[local_starts]
        partition_keys[is_duplicate] = doc_ids[rows[is_duplicate]].view(np.uint64)
        buckets = scale_to_range(mixed(partition_keys), self.buckets).astype(np.int32)
        run_keys = starts - np.arange(len(starts))
        run_offsets = find_run_offsets(
            run_keys, starts // SEGMENT_WINDOWS, rows, buckets, is_duplicate
        )
        run_starts = run_offsets[:-1]
        counts = np.diff(run_offsets).astype(np.int32)
        yield starts[run_starts], counts, rows[run_starts], buckets[
            run_starts
        ], is_duplicate[run_starts]


def _split_by_minimizer(
    data: np.ndarray, text_offsets: np.ndarray, window: int
) -> Iterator[Arrays]:
    """Yield the start, window count, row and minimizer of each same-minimizer run within a text."""
    ngram_bytes = min(window, MINIMIZER_BYTES)
    for chunk_start in range(0, len(data) - window + 1, SCAN_CHUNK_SUFFIXES):
        minimizers = _hash_substrings(
            data[chunk_start : chunk_start + SCAN_CHUNK_SUFFIXES + window - 1],
            ngram_bytes,
        )
        covered = 1
        while step := min(covered, window - ngram_bytes + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        is_run_start = np.ones(len(minimizers), bool)
        is_run_start[1:] = minimizers[1:] != minimizers[:-1]
        is_run_start[::SEGMENT_WINDOWS] = True
        in_chunk = slice(
            *np.searchsorted(text_offsets, [chunk_start, chunk_start + len(minimizers)])
        )
        is_run_start[text_offsets[in_chunk] - chunk_start] = True
        run_starts = np.flatnonzero(is_run_start)
        starts = run_starts + chunk_start
        rows = np.searchsorted(text_offsets, starts, "right").astype(np.int32) - 1
        max_counts = text_offsets[rows + 1] - starts - window + 1
        counts = np.minimum(
            np.diff(run_starts, append=len(minimizers)), max_counts
        ).astype(np.int32)
        has_windows = counts > 0
        yield starts[has_windows], counts[has_windows], rows[has_windows], minimizers[
            run_starts[has_windows]
        ]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    blocks = sliding_uint64(data).copy()
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, length, 8):
        hashes ^= hashes >> 32
        hashes += (
            blocks[offset : offset + count] & LOW_BYTE_MASKS[min(8, length - offset)]
        )
        hashes *= GOLDEN_RATIO_64
    return hashes


def _find_skewed_minimizers(
    texts_df: DataFrame, window: int, max_suffixes: float
) -> np.ndarray:
    """Return the minimizers estimated from a sample to have more than ``max_suffixes`` suffixes."""

    def count_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for _, counts, _, minimizers in _split_by_minimizer(
                *flatten_texts(batch["text"]), window
            ):
                unique_minimizers, inverse = np.unique(
                    minimizers.view(np.int64), return_inverse=True
                )
                totals = np.bincount(inverse, counts).astype(np.int64)
                yield pa.record_batch({"minimizer": unique_minimizers, "n": totals})

    counts_df = texts_df.sample(CENSUS_SHARE, seed=0).mapInArrow(
        count_suffixes, "minimizer bigint, n bigint"
    )
    totals_df = counts_df.groupBy("minimizer").agg(F.sum("n").alias("n"))
    skewed_df = totals_df.filter(
        col("n") > max(max_suffixes * CENSUS_SHARE, SEGMENT_WINDOWS)
    )
    top_skewed_df = skewed_df.orderBy(desc("n")).limit(MAX_SKEWED_MINIMIZERS)
    return top_skewed_df.toArrow()["minimizer"].to_numpy().view(np.uint64)


def _sort_buckets(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    for payloads in iter_bucket_payloads(batches):
        columns = zip(
            *(
                unpack_payload(payload, SEGMENT_DTYPES + SPAN_DTYPES)
                for payload in payloads
            )
        )
        data, doc_ids, positions, counts, *known_spans = map(np.concatenate, columns)
        yield pa.record_batch(known_spans, schema)
        segment_offsets = lengths_to_offsets(counts)
        segment_ids = offsets_to_segment_ids(segment_offsets)
        starts = np.arange(len(segment_ids)) + segment_ids * (window - 1)
        is_duplicate = find_duplicate_windows(
            data, starts, doc_ids[segment_ids], window
        )
        run_offsets = find_run_offsets(segment_ids, is_duplicate)
        run_starts = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
        run_lengths = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]
        segment_ids = segment_ids[run_starts]
        span_starts = positions[segment_ids] + run_starts - segment_offsets[segment_ids]
        yield pa.record_batch(
            [doc_ids[segment_ids], span_starts, span_starts + run_lengths + window - 1],
            schema,
        )


def _merge_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans, producing one row per document."""
    for chunk in chunk_by_group(
        batches, "doc_id", lambda batch: np.ones(len(batch), int), 2**20
    ):
        doc_ids = chunk["doc_id"].to_numpy()
        doc_prefixes = offsets_to_segment_ids(find_run_offsets(doc_ids)) << 32
        starts = np.sort(chunk["start"].to_numpy() + doc_prefixes)
        ends = np.sort(chunk["end"].to_numpy() + doc_prefixes)
        is_gap = starts[1:] > ends[:-1]
        is_span_start = np.append(True, is_gap)
        is_span_end = np.append(is_gap, True)
        span_offsets = find_run_offsets(doc_ids[is_span_start])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[is_span_start][span_offsets[:-1]],
                "starts": to_list_array(
                    (starts - doc_prefixes)[is_span_start].astype(np.int32),
                    span_offsets,
                ),
                "ends": to_list_array(
                    (ends - doc_prefixes)[is_span_end].astype(np.int32), span_offsets
                ),
            }
        )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        data, text_offsets = flatten_texts(chunk["text"])
        (starts, span_offsets), (ends, _) = flatten_lists(
            chunk["starts"]
        ), flatten_lists(chunk["ends"])
        span_rows, text_lengths = offsets_to_segment_ids(span_offsets), np.diff(
            text_offsets
        )
        starts, ends = (
            np.minimum(positions, text_lengths[span_rows]).astype(np.int32)
            for positions in (starts, ends)
        )
        boundaries = np.column_stack([starts, ends]) + text_offsets[span_rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": text_lengths,
                "kept": to_binary_array(
                    data[keep_mask],
                    text_offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "removed": to_list_array(spans, span_offsets),
            }
        )
