"""Token ids in flat binary shards, with a minimal perfect hash index from document id to offset.

A store is a folder containing:

- ``ids/*.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  A trainer can memory-map them. Documents are stored in ascending id order.
- ``index/*.mph``: one file per index partition: its pilots, then one ``SLOT_DTYPE`` per document.
- ``shards``, ``parts`` and ``layout``: Parquet metadata tables that list the committed files and
  their format. ``layout`` is written last and marks the store as complete.

Fetching a document takes three positional reads: pilot, slot and token ids. Every task attempt
writes uniquely named files, and only those of successful attempts are recorded in the metadata, so
a failed or retried task cannot corrupt or duplicate data.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from reviewmill.errors import MissingInputError
from reviewmill.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_texts,
    find_run_offsets,
    split_by_weight,
    chunk_by_text_bytes,
)
from reviewmill.llm.documents import select_texts_with_id
from reviewmill.llm.hashing import mixed
from reviewmill.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from reviewmill.llm.word_cache import ID_TYPE, WordCache, find_safe_split_offsets
from reviewmill.operators.numbering import sum_preceding
from reviewmill.operators.staging import materialise_lookup, create_small_table, stage
from reviewmill.operators.workers import cache_per_worker
from reviewmill.settings import SHUFFLE_PARTITIONS
from reviewmill.sources import filesystem
from reviewmill.sources.filesystem import resolve_arrow_path

# The fingerprint is a bijective hash of the document id, so lookups have no false positives.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
FINGERPRINT_SEED = 1
KEYS_PER_PARTITION = 2**20
FETCH_CHUNK_IDS = 2**20
JOINED_WORDS = 128
# Byte ranges separated by at most this gap are coalesced into a single read.
MAX_READ_GAP_BYTES = 2**12
DOC_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"


class TokenStore:
    """A fully written token store, in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        if not filesystem.exists(spark, f"{folder}/layout"):
            raise MissingInputError(f"No complete token store at {folder}")
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, folder)
        self.id_type, self._n_parts = spark.read.parquet(f"{folder}/layout").first()

    @classmethod
    def write(
        cls, documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
    ) -> "TokenStore":
        """Tokenize each document, append ``end_id``, and write the store to a new folder.

        ``tokenizer_path`` is a local ``tokenizer.json``; special tokens are encoded as plain text.
        A null or empty text is stored as just ``end_id``. Rows with a null id are dropped. Rows
        with duplicate ids are all stored, and the index points to the one whose text sorts first.
        """
        spark = documents.sparkSession
        if filesystem.exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        folder, n_partitions = filesystem.qualify_path(
            spark, folder
        ), SHUFFLE_PARTITIONS.of(spark)
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_token_id < 2**16 else "<u4"
        for subfolder in ("ids", "index"):
            filesystem.make_folder(spark, f"{folder}/{subfolder}")

        partitioned = select_texts_with_id(documents).repartitionByRange(
            n_partitions, "doc_id"
        )
        encoder = cache_per_worker(spark, _build_text_encoder, definition)
        write_shard = partial(_write_shard, folder, encoder, end_id, id_type)
        locations = stage(
            partitioned.sortWithinPartitions("doc_id", "text")
            .withColumn("shard", spark_partition_id())
            .mapInArrow(write_shard, f"{DOC_LOCATION_SCHEMA}, file string")
        )
        shards = locations.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        shard_start = sum_preceding("n_tokens", [], ["shard"])
        shards.withColumn("start", shard_start).write.parquet(f"{folder}/shards")

        n_parts = max(n_partitions, ceil(locations.count() / KEYS_PER_PARTITION))
        first_location = F.min(struct("shard", "offset", "n_tokens")).alias("first")
        entries = (
            locations.groupBy("doc_id")
            .agg(first_location)
            .select("doc_id", "first.*", _index_partition_id(n_parts))
        )
        parts = entries.groupBy("part").applyInArrow(
            lambda table: _write_index_partition(folder, table),
            "part int, file string, n_keys bigint",
        )
        parts.write.parquet(f"{folder}/parts")
        layout = create_small_table(
            spark, [(id_type, n_parts)], "id_type string, n_parts int"
        )
        layout.write.parquet(f"{folder}/layout")
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        """Return ``shard``, ``file``, ``n_tokens`` and global token offset ``start`` per shard."""
        return self._spark.read.parquet(f"{self._folder}/shards")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` for each key in the store."""
        parts = materialise_lookup(self._spark.read.parquet(f"{self._folder}/parts"))
        doc_ids = keys.select(col("doc_id").cast("long")).dropna()
        lookups = doc_ids.select("doc_id", _index_partition_id(self._n_parts)).join(
            parts, "part"
        )
        sorted_lookups = lookups.hint("rebalance", "part").sortWithinPartitions("part")
        return sorted_lookups.mapInArrow(
            partial(_read_index_slots, self._folder), DOC_LOCATION_SCHEMA
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each key in the store.

        ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
        unsigned 32-bit integers, regardless of their width on disk.
        """
        shards = materialise_lookup(self.shards().drop("n_tokens"))
        locations = self.locate(keys).join(shards, "shard")
        # Partition by ranges of about 16 million tokens, regardless of their row count.
        offset_bucket = shiftright("offset", 24)
        partitioned = locations.repartition(
            SHUFFLE_PARTITIONS.of(self._spark), "shard", offset_bucket
        )
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(_read_token_ids, self._folder, np.dtype(self.id_type)),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )


def _index_partition_id(n_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_parts)).cast("int").alias("part")


def _build_text_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder from texts to token ids and offsets, with a word cache where it is safe."""
    # Spark allocates one core per task, so a thread pool would only contend with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            list(map(len, encoded))
        )

    def encode_words(words: list[bytes]) -> np.ndarray:
        """Encode words, concatenating them at safe split points to amortise per-call overhead."""
        data, offsets = flatten_texts(pa.array(words, pa.large_binary()))
        is_chunk_boundary = ~np.isin(
            offsets, find_safe_split_offsets(data, offsets[:0])
        )
        is_chunk_boundary[::JOINED_WORDS] = is_chunk_boundary[-1] = True
        ids, _ = encode(
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        ).to_numpy(False)

    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_lengths = np.array([len(token or "") for token in tokens])
        return WordCache(encode_words).encode
    return lambda texts: encode(texts.to_pylist())


def _write_shard(
    folder: str, encoder: Callable, end_id: int, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_by_text_bytes(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    encode, tokens_written = encoder(), 0
    file = f"ids/{first_chunk['shard'][0].as_py():06}-{uuid.uuid4().hex}.bin"
    fs, path = resolve_arrow_path(f"{folder}/{file}")
    with fs.open_output_stream(path) as shard_file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encode(chunk["text"])
            shard_file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file, len(chunk)),
                }
            )


def _write_index_partition(folder: str, locations: pa.Table) -> pa.Table:
    keys = locations["doc_id"].to_numpy()
    part = locations["part"][0]
    pilots = find_pilots(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    slot_indices = compute_slots(
        keys, pilots[compute_buckets(keys, len(keys))], len(keys)
    )
    slots["fingerprint"][slot_indices] = mixed(keys, FINGERPRINT_SEED)
    for name in ("offset", "shard", "n_tokens"):
        slots[name][slot_indices] = locations[name].to_numpy()
    file = f"index/{part.as_py():06}-{uuid.uuid4().hex}.mph"
    fs, path = resolve_arrow_path(f"{folder}/{file}")
    with fs.open_output_stream(path) as index_file:
        index_file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [part], "file": [file], "n_keys": [len(keys)]})


def _read_index_slots(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for index_file, batch in _iter_batches_by_file(folder, batches, "part"):
        keys = batch["doc_id"].to_numpy()
        n_keys = batch["n_keys"][0].as_py()
        pilots = _read_ranges(index_file, PILOT_TYPE, compute_buckets(keys, n_keys), 1)
        pilot_bytes = bucket_count(n_keys) * PILOT_TYPE.itemsize
        slots = _read_ranges(
            index_file, SLOT_DTYPE, compute_slots(keys, pilots, n_keys), 1, pilot_bytes
        )
        is_stored = slots["fingerprint"] == mixed(keys, FINGERPRINT_SEED)
        yield pa.record_batch(
            {
                "doc_id": keys[is_stored],
                "shard": slots["shard"][is_stored],
                "offset": slots["offset"][is_stored],
                "n_tokens": slots["n_tokens"][is_stored].astype(np.int64),
            }
        )


def _read_token_ids(
    folder: str, id_type: np.dtype, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard_file, batch in _iter_batches_by_file(folder, batches, "shard"):
        for start, end in split_by_weight(
            batch["n_tokens"].to_numpy(), FETCH_CHUNK_IDS
        ):
            chunk = batch[start:end]
            offsets = chunk["offset"].to_numpy()
            lengths = chunk["n_tokens"].to_numpy()
            ids = _read_ranges(shard_file, id_type, offsets, lengths).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": chunk["start"].to_numpy() + offsets,
                    "n_tokens": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )


def _iter_batches_by_file(
    folder: str, batches: Batches, file_id_column: str
) -> Iterator[tuple[pa.NativeFile, pa.RecordBatch]]:
    """Yield the open file and the rows for each run of equal ``file_id_column`` values."""
    for batch in batches:
        for start, end in pairwise(
            find_run_offsets(batch[file_id_column].to_numpy()).tolist()
        ):
            fs, path = resolve_arrow_path(f"{folder}/{batch['file'][start]}")
            with fs.open_input_file(path) as file:
                yield file, batch[start:end]


def _read_ranges(
    file: pa.NativeFile,
    dtype: np.dtype,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    header_bytes: int = 0,
) -> np.ndarray:
    """Read and concatenate ranges of an on-disk ``dtype`` array, coalescing nearby reads."""
    order = np.argsort(starts)
    byte_starts = header_bytes + starts[order] * dtype.itemsize
    byte_ends = header_bytes + (starts + lengths)[order] * dtype.itemsize
    is_new_read = np.append(True, byte_starts[1:] - byte_ends[:-1] > MAX_READ_GAP_BYTES)
    buffers = [b""] * len(order)
    for group_start, group_end in pairwise(
        [*np.flatnonzero(is_new_read).tolist(), len(order)]
    ):
        base = byte_starts[group_start]
        group = slice(group_start, group_end)
        data = memoryview(file.read_at(byte_ends[group].max() - base, base))
        ranges = order[group], byte_starts[group] - base, byte_ends[group] - base
        for row, start, end in zip(*(column.tolist() for column in ranges)):
            buffers[row] = data[start:end]
    return np.frombuffer(b"".join(buffers), dtype)
