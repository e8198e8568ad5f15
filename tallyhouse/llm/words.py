"""Vectorized word operations on batches of texts. The words of text ``i`` are ``words[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_MAX_CACHE_BYTES = 48 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sums_by_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[encoded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= np.uint64(_GOLDEN)
        windows += hashes[step : step + count]
    return windows


def distinct_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter non-empty texts yield one shingle."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    windows = hash_windows(np.insert(hashes, np.repeat(offsets[1:], padding), 0), width)
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(lengths + padding).tolist(), counts.tolist()
    ):
        shingles = np.sort(windows[start : start + count])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def mix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply the SplitMix64 mixer, a seeded pseudorandom permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_1)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_2)
    return mixed ^ (mixed >> 31)


class WordCache:
    """Memoize an expensive vectorized function that returns one value per word.

    Entries are stored in two Arrow arrays. When these exceed ``max_bytes``, all entries outside the
    current batch are evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.string())
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._values = pa.concat_arrays([self._values, self._compute(cache_misses)])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct_words, values
        return values.take(encoded.indices)
