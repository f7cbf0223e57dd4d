"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho & Dietzfelbinger 2009).

Keys are hashed into buckets of two on average. Each bucket stores a pilot: a seed that hashes its
keys to free slots or, for a single key, the slot itself encoded as a negative number. This maps n
keys to exactly n slots at 16 bits per key, and a lookup reads one pilot regardless of n.
"""

import numpy as np

from reviewmill.llm.batches import lengths_to_offsets
from reviewmill.llm.hashing import mixed, scale_to_range

PILOT_TYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return scale_to_range(mixed(keys), bucket_count(n_keys))


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to another key's slot."""
    return np.where(
        pilots < 0, ~pilots, scale_to_range(mixed(mixed(keys), np.abs(pilots)), n_keys)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct integer keys, placing the largest buckets first."""
    n_keys = len(keys)
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(n_keys, bool)
    slot_owners = np.empty(n_keys, np.int64)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], n_keys)
            slot_owners[slots] = key_indices = np.arange(slots.size).reshape(
                slots.shape
            )
            is_placed = (~is_occupied[slots] & (slot_owners[slots] == key_indices)).all(
                axis=1
            )
            is_occupied[slots[is_placed]] = True
            pending = pending[~is_placed]
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
