"""Minimal perfect hashing using the hash-and-displace algorithm (Pagh, 1999).

Keys are hashed into buckets of about two. Each bucket has a *pilot*, a hash seed that maps its keys to free
slots. Singleton buckets are placed last, when few slots are free, and their pilot encodes the slot directly.
As a result, n keys fill exactly n slots, and a lookup reads a single pilot regardless of n.
"""

from itertools import count

import numpy as np

from tallyhouse.llm.words import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket (pilot index) of each unsigned 64-bit key."""
    return (mix64(keys, 1) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to some other key's slot."""
    hashed = mix64(keys ^ mix64(pilots.astype(np.uint64), 2), 3) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto slots 0 to ``len(keys) - 1``."""
    n_keys = len(keys)
    if not np.diff(np.sort(keys)).all():
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        key_indices = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
        pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, bucket_size)
        for pilot in count():
            if not len(pending):
                break
            slots = compute_slots(keys[pending], np.array([pilot]), n_keys)
            placed = _claim_free_slots(slots, occupied)
            pilots[buckets[pending[placed, 0]]] = pilot
            pending = pending[~placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _claim_free_slots(slots: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Claim rows whose slots are all free, updating ``occupied``, and return their mask. Earlier rows have priority."""
    placed = ~occupied[slots].any(axis=1)
    candidate_slots = slots[placed]
    is_first_occurrence = np.zeros(candidate_slots.size, bool)
    is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
    placed[placed] = is_first_occurrence.reshape(candidate_slots.shape).all(axis=1)
    occupied[slots[placed]] = True
    return placed
