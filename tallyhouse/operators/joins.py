"""Joins that preserve parallelism on skewed data.

None of them uses a broadcast hint, so Spark broadcasts a side only when it is under the size threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.sieve import Sieve
from tallyhouse.session import materialize

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
_ROWS_PER_SALT = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both sides come directly
    from a shuffle. A lookup that was just grouped by the join key would reuse its partitioning, leaving
    the hot key in one task. The coalesce merges no partitions; it discards the known output
    partitioning so that the skew join optimization can apply.
    """
    on = on if isinstance(on, (str, Column)) else list(on)
    return rows.join(lookup.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def join_to_state(state: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Full outer join ``delta`` to the cumulative ``state``, without shuffling ``state`` if it is bucketed.

    When both sides are partitioned by the join key, Spark reshuffles the one with fewer partitions. On a
    large cluster the newly aggregated delta would have more, so its partitioning is hidden from the planner.
    """
    return lookup_join(state, delta, key, "full")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows and their ``count``, or None if there are none."""
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > threshold)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, splitting each hot key into salt buckets.

    Such keys have small input but large output, so AQE does not detect the skew. Rows are counted
    per key first, so each right row is replicated only once per salt bucket of its key.
    """
    hot_keys = find_hot_keys(left, on, rows_per_salt)
    if hot_keys is None:
        return left.join(right, list(on))
    salt_counts = hot_keys.select(
        *on, ceil(col("count") / rows_per_salt).alias("_strips")
    )
    num_salts = coalesce("_strips", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(rows, salt_counts, on, "left")
            .withColumn("_salt", salt)
            .drop("_strips")
        )

    left_salt = pmod(xxhash64(left_id), num_salts)
    right_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt(left, left_salt)
        .join(add_salt(right, right_salts), [*on, "_salt"])
        .drop("_salt")
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, on: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Return the ``rows`` with no match in ``existing``, comparing the ``on`` columns with null-safe equality.

    Both sides are prefiltered by a hash of those columns, so only candidate matches are shuffled
    and compared exactly. Both sides are scanned more than once. With ``distinct``, the same passes also
    deduplicate ``rows``.
    """
    match_filter = Sieve.of_shared(rows, existing, on, with_repeats=distinct)
    candidates = (
        match_filter.suspects(rows).distinct()
        if distinct
        else match_filter.suspects(rows)
    )
    existing = match_filter.suspects(existing).selectExpr(
        *[f"`{name}` AS `_known_{name}`" for name in on]
    )
    join_condition = expr(" AND ".join(f"`{name}` <=> `_known_{name}`" for name in on))
    return candidates.join(existing, join_condition, "left_anti").union(
        match_filter.others(rows)
    )
