"""Array and map helpers for cumulative state. Merges are null-safe: if one side is null, the other is returned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    concat,
    greatest,
    lit,
    map_entries,
    map_zip_with,
    size,
    sort_array,
)


def append_items(existing: Column, new_items: Column) -> Column:
    """Concatenate two arrays."""
    return coalesce(concat(existing, new_items), existing, new_items)


def sorted_union(left: Column, right: Column) -> Column:
    """Return the sorted, deduplicated union of two sorted arrays of distinct values."""
    return coalesce(sort_array(array_union(left, right)), left, right)


def merge_date_maps(left: Column, right: Column) -> Column:
    """Merge two maps of date arrays by key. The merge is idempotent, commutative and associative."""
    return coalesce(
        map_zip_with(left, right, lambda _, v1, v2: sorted_union(v1, v2)), left, right
    )


def sorted_entries(mapping: Column) -> Column:
    """Return a map's entries sorted by key, so that maps can be compared and grouped."""
    return sort_array(map_entries(mapping))


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` items, or all of them if there are fewer."""
    return F.slice(items, greatest(size(items) - count + 1, lit(1)), count)


def array_total(numbers: Column) -> Column:
    """Sum an array of integers as a bigint."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
