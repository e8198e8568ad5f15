"""Aggregate helpers shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    struct,
)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def collect_sorted_set(value: Column | str) -> Column:
    """Collect distinct values in ascending order. Use only for low-cardinality values, such as calendar days."""
    return sort_array(collect_set(value))


def collect_sorted_map(key: Column | str, value: Column | str) -> Column:
    """Collect key-value pairs into a map sorted by key. Keys must be unique within the group."""
    return map_from_entries(sort_array(collect_list(struct(key, value))))


def max_struct(*order_cols: Column | str) -> Column:
    """Return the maximum struct of the given columns, compared in order. Nulls sort lowest."""
    return F.max(struct(*order_cols))
