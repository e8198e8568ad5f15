"""Fact tables: deduplication, star joins, upserts and rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.aggregates import max_struct
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sieve import Sieve


def dedupe_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by`` and breaking ties on the remaining columns.

    The ordering is total, so the result does not depend on input order. Rows are selected with an
    aggregate, so partial aggregation collapses duplicates before the shuffle. Rows with a null in
    any key column are dropped.
    """
    sort_cols = [
        *order_by,
        *[name for name in rows.columns if name not in {*keys, *order_by}],
    ]
    valid_rows = _drop_null_keys(rows, keys)
    if not sort_cols:
        return valid_rows.distinct()
    if len(sort_cols) == 1:
        # A scalar max can use hash aggregation, whereas a struct max requires sort aggregation.
        return (
            valid_rows.groupBy(*keys)
            .agg(F.max(sort_cols[0]).alias(sort_cols[0]))
            .selectExpr(*_quote_columns(rows.columns))
        )
    deduped = valid_rows.groupBy(*keys).agg(max_struct(*sort_cols).alias("_row"))
    return deduped.select(*keys, "_row.*").selectExpr(*_quote_columns(rows.columns))


def dedupe_wide_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``dedupe_rows``, but shuffle only a hash for rows with a unique key.

    ``rows`` is scanned three times.
    """
    valid_rows = _drop_null_keys(rows, keys)
    duplicate_filter = Sieve.of_repeats(valid_rows, keys)
    return dedupe_rows(duplicate_filter.suspects(valid_rows), keys, order_by).union(
        duplicate_filter.others(valid_rows)
    )


def enrich_fact(
    fact: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str
) -> DataFrame:
    """Add a dimension's columns to a fact table with an inner join.

    The dimension is first deduplicated to its greatest row per key to prevent join fan-out.
    """
    on = fact_key if fact_key == dimension_key else col(fact_key) == col(dimension_key)
    return lookup_join(fact, dedupe_rows(dimension, [dimension_key]), on)


def build_fact(
    details: DataFrame,
    headers: DataFrame,
    on: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Mapping[str, Column] | None = None,
    wide: bool = False,
) -> DataFrame:
    """Build one fact row per key of ``details``, joined to its header and projected to ``columns``, if given.

    Both sides are deduplicated before the join. This selects the same row as ranking all joined
    rows would, while avoiding join fan-out. Set ``wide`` to deduplicate the details with
    ``dedupe_wide_rows``.
    """
    dedupe = dedupe_wide_rows if wide else dedupe_rows
    fact = enrich_fact(dedupe(details, keys, order_by), headers, on, on)
    return (
        fact.select(*[value.alias(name) for name, value in columns.items()])
        if columns
        else fact
    )


def upsert_rows(state: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``state`` by key. Existing rows are shuffled only if they may be replaced."""
    key_filter = Sieve.of_keys(state, delta, keys)
    unmatched = key_filter.suspects(state).join(
        delta.select(*keys), list(keys), "left_anti"
    )
    return unmatched.unionByName(key_filter.others(state)).unionByName(delta)


def flag_rate(
    fact: DataFrame, group_cols: Sequence[str], flag_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the ``rows`` and ``flagged`` counts, the ``percent`` flagged and any ``extra_aggs`` per group."""
    counts = fact.groupBy(*group_cols).agg(
        *extra_aggs, count("*").alias("rows"), count_if(flag_col).alias("flagged")
    )
    return counts.withColumn("percent", col("flagged") * 100.0 / col("rows"))


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in keys))


def _quote_columns(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
