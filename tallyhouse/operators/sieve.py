"""Bloom filtering to avoid shuffling wide rows when only a few of them can match.

``Sieve`` is a Bloom filter over a set of keys, stored as a table of 64-bit words. It has at most 2**19 rows for any
number of keys, so it can always be broadcast. It splits a table, without a shuffle, into candidate matches
(``suspects``) and definite non-matches (``others``). Only the candidates need the exact join or aggregation.
With tens of millions of keys the filter saturates and most rows pass, which loses the speedup but not correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from tallyhouse.session import materialize

_WORDS = 1 << 19
# Offsets of the 6-bit hash slices that each select one bit of the word.
_BIT_CHOICES = (40, 46, 52)


class Sieve:
    """Bloom filter over the ``_hash`` column of ``hashes``. ``key_hash`` computes the hash of a probed row."""

    def __init__(self, hashes: DataFrame, key_hash: Column):
        self._hashes, self._key_hash = hashes, key_hash
        word_index, mask = _get_word_index_and_mask(col("_hash"))
        self._words = broadcast(
            hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        word_index, mask = _get_word_index_and_mask(key_hash)
        self._is_caught = (word_index == col("_word")) & col("_bits").bitwiseAND(
            mask
        ).eqNullSafe(mask)

    @classmethod
    def of_keys(cls, rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> "Sieve":
        """Build a filter for the ``rows`` that match a row of ``keys`` on the ``on`` columns."""
        key_hash = _key_hash(rows, keys, on)
        return cls(keys.select(key_hash.alias("_hash")), key_hash)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, on: Sequence[str], at_least: int = 2
    ) -> "Sieve":
        """Build a filter for the ``rows`` whose key (the ``on`` columns) occurs ``at_least`` times or more."""
        key_hash = _key_hash(rows, rows, on)
        return cls(
            rows.groupBy(key_hash.alias("_hash"))
            .count()
            .filter(col("count") >= at_least),
            key_hash,
        )

    @classmethod
    def of_shared(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        with_repeats: bool = False,
    ) -> "Sieve":
        """Build a filter for the keys present in both tables. It applies to either table, and both may be large.

        If ``with_repeats`` is set, it also matches duplicate keys within ``left``, without an extra pass.
        """
        key_hash = _key_hash(left, right, on)
        left_hashes, right_hashes = (
            df.select(key_hash.alias("_hash")) for df in (left, right)
        )
        if not with_repeats:
            return cls(right_hashes.join(left_hashes, "_hash", "left_semi"), key_hash)
        left_counts = cls.of_repeats(
            left, _get_hash_compatible_keys(left, right, on), at_least=1
        )._hashes
        # Rebalance so that the aggregation's hash table is not held by the tasks that sort for the join.
        joined = left_counts.hint("rebalance", "_hash").join(
            right_hashes.toDF("_theirs"), expr("_hash = _theirs"), "left"
        )
        return cls(joined.filter("count > 1 OR _theirs IS NOT NULL"), key_hash)

    def materialized(self) -> "Sieve":
        """Return the same filter with its hashes materialized, for reuse across actions."""
        return Sieve(materialize(self._hashes), self._key_hash)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the filter: all true matches, plus any false positives."""
        return rows.join(self._words, self._is_caught, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match: the complement of ``suspects``."""
        return rows.join(self._words, self._is_caught, "left_anti")


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the key columns, skipping any where equal values can differ in bytes so that equal keys hash equally."""
    return xxhash64(lit(0), *_get_hash_compatible_keys(left, right, on))


def _get_hash_compatible_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[str]:
    key_types = zip(on, left.select(*on).dtypes, right.select(*on).dtypes)
    return [
        name
        for name, (_, left_type), (_, right_type) in key_types
        if left_type == right_type and "collate" not in left_type
    ]


def _get_word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_CHOICES
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return key_hash.bitwiseAND(_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
