"""Deterministic, size-limited sampling for model training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from tallyhouse.llm.addresses import ADDRESS_COLUMNS

_KEY_SPACE_SIZE = 1 << 62


def sample_documents(
    addressed_df: DataFrame, strata: Sequence[DataFrame], limit: int, seed: int
) -> DataFrame:
    """Sample the ``doc_id`` and ``text`` of up to ``limit`` rows per stratum, in one pass over the texts.

    Each stratum is a DataFrame as returned by ``select_ids``. Only ids are sampled and then broadcast, so
    no text is shuffled. ``stratum`` is the index in ``strata``, and ``draw`` is the sample's sort key.
    """
    sampled_id_dfs = [
        _sample_ids(ids_df, limit, seed + index).withColumn("stratum", lit(index))
        for index, ids_df in enumerate(strata)
    ]
    sample_df = addressed_df.join(
        broadcast(reduce(DataFrame.union, sampled_id_dfs)), list(ADDRESS_COLUMNS)
    )
    return sample_df.select("row.doc_id", "row.text", "stratum", "draw")


def select_ids(
    addressed_df: DataFrame, allowlist_df: DataFrame | None = None
) -> DataFrame:
    """Select the address and ``doc_id`` of each row, optionally restricted to the ids in ``allowlist_df``."""
    ids_df = addressed_df.select(*ADDRESS_COLUMNS, "row.doc_id")
    return (
        ids_df
        if allowlist_df is None
        else ids_df.join(allowlist_df.select("doc_id"), "doc_id", "left_semi")
    )


def _sample_ids(ids_df: DataFrame, limit: int, seed: int) -> DataFrame:
    # Fall back to the position for null ids, which would otherwise share a hash and be sampled together.
    sample_key = pmod(
        xxhash64(coalesce(col("doc_id").cast("bigint"), "position"), lit(seed)),
        lit(_KEY_SPACE_SIZE),
    )
    # Oversample so that the filter almost certainly keeps enough rows, but few enough to sort in one task.
    fraction = min((1.25 * limit + 100) / max(ids_df.count(), 1), 1)
    candidates_df = ids_df.select(*ADDRESS_COLUMNS, sample_key.alias("draw")).filter(
        col("draw") < int(fraction * _KEY_SPACE_SIZE)
    )
    return candidates_df.orderBy("draw", "position").limit(limit)
