"""Task-side Arrow batch utilities: NumPy conversion and chunking by size or by group."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]
Arrays = tuple[np.ndarray, ...]

# Text is processed in chunks of this size so that temporary arrays stay in the CPU cache.
TEXT_CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, which also caps the number of rows in a chunk.
ROW_BYTES = 512
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from Spark's 64 MB default, unless already configured.

    Several copies of each batch are held off-heap, where nothing else limits memory usage.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * TEXT_CHUNK_BYTES)


def release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, so their allocators would otherwise retain the peak memory
    of earlier jobs.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the ``n + 1`` text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated list values and the ``n + 1`` list offsets."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the given element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return index ranges of total weight about ``limit``, exceeding it by at most one element."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def chunk_by_text_bytes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``TEXT_CHUNK_BYTES`` of ``text`` each, never splitting a text."""
    release_freed_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in split_by_weight(sizes + ROW_BYTES, TEXT_CHUNK_BYTES):
            yield batch[start:end]
    release_freed_memory()


def chunk_by_group(
    batches: Batches,
    key: str,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of total weight about ``limit``, never splitting a group.

    The input must be sorted by ``key``.
    """
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = find_run_offsets(rows[key].to_numpy())
        weights = np.add.reduceat(weight_fn(rows), offsets[:-1], dtype=np.int64)
        for start, end in split_by_weight(weights[:-1], limit):
            yield rows[offsets[start] : offsets[end]]
        pending_group = rows[offsets[-2] :]
    if pending_group is not None:
        yield pending_group


def coalesce_arrays(chunks: Iterable[Arrays], min_size: int) -> Iterator[Arrays]:
    """Concatenate tuples of equal-length arrays until they reach ``min_size`` elements.

    The final tuple may be smaller.
    """
    buffered, count = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        count += len(chunk[0])
        if count >= min_size:
            merged = tuple(map(np.concatenate, zip(*buffered)))
            buffered = []
            count = 0
            yield merged
    if count:
        yield tuple(map(np.concatenate, zip(*buffered)))
