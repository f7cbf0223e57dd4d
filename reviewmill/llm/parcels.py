"""Shuffle billions of tiny records as compressed columnar payloads, one per task and bucket.

Spark's per-row overhead, in time and on disk, exceeds the cost of a record of a few bytes. Spark
still partitions, sorts, stores and recovers the payloads; only their contents are opaque to it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmill.llm.batches import Arrays, Batches, find_run_offsets
from reviewmill.settings import SHUFFLE_PARTITIONS

PAYLOAD_SCHEMA = "bucket int, contents array<binary>"
SHUFFLE_BATCH_BYTES = 2**22
# For data with a skewed byte distribution and only accidental repeats. Encoding a short match costs
# more space and time than entropy coding its bytes, so only search for long, recent matches.
ENTROPY_CODING_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 7,
    "hash_log": 6,
}


def group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct bucket with the indices at which it occurs, in ascending order."""
    downcast = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    for start, end in pairwise(find_run_offsets(downcast[order]).tolist()):
        yield int(downcast[order[start]]), order[start:end]


def pack_payloads(
    payloads: Iterable[tuple[int, Arrays]],
    dtypes: Sequence[str],
    compression: Mapping[str, int] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Serialise ``(bucket, arrays)`` pairs to ``PAYLOAD_SCHEMA`` rows, casting to ``dtypes``.

    Arrays are byte-shuffled (bytes of equal significance are grouped), which compresses far better.
    """
    params = zstandard.ZstdCompressionParameters(**compression) if compression else None
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    schema = pa.schema({"bucket": pa.int32(), "contents": pa.list_(pa.binary())})
    buckets, contents, batch_bytes = [], [], 0
    for bucket, arrays in payloads:
        typed_arrays = [
            np.ascontiguousarray(*pair) for pair in zip(arrays, dtypes, strict=True)
        ]
        byte_planes = [
            array.view(np.uint8).reshape(-1, array.itemsize).T for array in typed_arrays
        ]
        buckets.append(bucket)
        contents.append([compress(plane.ravel()) for plane in byte_planes])
        batch_bytes += sum(map(len, contents[-1]))
        if batch_bytes >= SHUFFLE_BATCH_BYTES:
            yield pa.record_batch([buckets, contents], schema)
            buckets, contents, batch_bytes = [], [], 0
    if buckets:
        yield pa.record_batch([buckets, contents], schema)


def unpack_payload(contents: Sequence[bytes], dtypes: Sequence[str]) -> Arrays:
    def decode_array(compressed: bytes, dtype: np.dtype) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return np.stack(byte_planes, axis=1).ravel().view(dtype)

    return tuple(map(decode_array, contents, map(np.dtype, dtypes)))


def repartition_by_bucket(payloads: DataFrame, *sort_cols: str) -> DataFrame:
    """Assign buckets to partitions round-robin, sorting each by bucket and then ``sort_cols``."""
    n_partitions = SHUFFLE_PARTITIONS.of(payloads.sparkSession)
    return payloads.repartitionById(n_partitions, col("bucket")).sortWithinPartitions(
        "bucket", *sort_cols
    )


def iter_bucket_payloads(batches: Batches) -> Iterator[Iterator[list[bytes]]]:
    """Yield an iterator of payload contents for each bucket. Input must be grouped by bucket."""
    rows = (
        (bucket, contents.as_py())
        for batch in batches
        for bucket, contents in zip(batch["bucket"].to_pylist(), batch["contents"])
    )
    for _, payloads in groupby(rows, itemgetter(0)):
        yield map(itemgetter(1), payloads)
