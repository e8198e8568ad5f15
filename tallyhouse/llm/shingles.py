"""Word shingle sets, sorted by corpus-wide document frequency.

The corpus is read twice and never shuffled. The first pass reports each block's shingles to a ``Census``,
using about two bytes per shingle, and the frequency levels are returned to each block. The second pass
sorts each set. Most sets are pruned at that point, since a quarter of their shingles occur nowhere else.

Shingles are compared by 64-bit hashes but counted by shorter keys. A key collision inflates a shingle's
frequency equally in every document, which adds work but does not affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.addresses import ADDRESS_COLUMNS, BlockMessageStore, get_input_bytes
from tallyhouse.llm.census import REPORT, Census, FrequencyLevels
from tallyhouse.llm.words import (
    distinct_windows,
    hash_words,
    lengths_to_offsets,
    mix64,
    split_words,
)
from tallyhouse.llm.workers import (
    sanitize_text,
    find_runs,
    ship_package,
    slice_by_bytes,
)
from tallyhouse.session import materialize, get_shuffle_partitions

_STORED_BYTES_PER_OWNER = 4 << 20
_ORDERED_SET_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "position": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "typicality": pa.float64(),
        "prefix": pa.int32(),
        "shingles": pa.list_(pa.int64()),
        "marks": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard ``threshold`` over shingles of ``width`` words, with A-Z lowercased.

    ``orders`` is the number of prefix filters, which affects performance but not the result.
    """

    threshold: float = 0.75
    width: int = 5
    orders: int = 3

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width >= 1 and 1 <= self.orders <= 8):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a positive width and 1 to 8 orders"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def build_ordered_sets(
    addressed_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize one row per document with its address, ``doc_id`` and shingle set ``size``.

    Sets that overlap enough with the rest of the corpus to be near-duplicate candidates also have a
    ``digest``. At least one row per digest has the remaining columns populated:

    ``shingles``    the shingles shared with another document, rarest first.
    ``prefix``      the prefix length, excluding shingles unique to this document.
    ``marks``       a one-byte bitmask per shingle; bit k is set if it is in the prefix under ordering k.
    ``typicality``  higher for sets whose shingles are more frequent; ties are extremely unlikely.
    """
    spark = addressed_df.sparkSession
    ship_package(spark)
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(get_input_bytes(addressed_df) / _STORED_BYTES_PER_OWNER),
    )
    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    texts_df = addressed_df.select(
        *ADDRESS_COLUMNS, doc_id, sanitize_text("row.text").alias("text")
    )
    census = Census.among(num_partitions)
    reports_df = texts_df.mapInArrow(
        partial(_report_shingle_counts, width=similarity.width, census=census),
        from_arrow_schema(REPORT),
    )
    frequency_store = BlockMessageStore(census.answer(reports_df))
    order_sets = partial(
        _order_shingle_sets,
        similarity=similarity,
        census=census,
        answers=frequency_store,
    )
    return materialize(
        texts_df.mapInArrow(order_sets, from_arrow_schema(_ORDERED_SET_SCHEMA))
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, pa.RecordBatch, list[np.ndarray]]]:
    """Split batches into single-block slices and yield the block id, the rows and each row's shingle set."""
    for block_rows in (
        batch[run] for batch in batches for run in find_runs(batch["block"].to_numpy())
    ):
        for rows in (
            block_rows[row_slice] for row_slice in slice_by_bytes(block_rows["text"])
        ):
            words, offsets = split_words(pc.ascii_lower(rows["text"]))
            yield rows["block"][0].as_py(), rows, distinct_windows(
                hash_words(words), offsets, width
            )


def _report_shingle_counts(
    batches: Iterator[pa.RecordBatch], width: int, census: Census
) -> Iterator[pa.RecordBatch]:
    for block_id, _, shingle_sets in _shingle_batches(batches, width):
        yield census.report(block_id, np.concatenate(shingle_sets))


def _order_shingle_sets(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    census: Census,
    answers: BlockMessageStore,
) -> Iterator[pa.RecordBatch]:
    get_block_levels = lru_cache(maxsize=1)(
        lambda block_id: FrequencyLevels(answers.fetch(block_id))
    )
    threshold = similarity.ratio
    for block_id, rows, shingle_sets in _shingle_batches(batches, similarity.width):
        batch_levels = get_block_levels(block_id)(
            census.keys(np.concatenate(shingle_sets))
        )
        split_offsets = lengths_to_offsets(
            [len(shingle_set) for shingle_set in shingle_sets]
        )[1:-1]

        records = rows.drop_columns("text").to_pylist()
        seen_digests = set()
        for record, shingles, levels in zip(
            records, shingle_sets, np.split(batch_levels, split_offsets)
        ):
            record["size"] = len(shingles)
            prefix_length = (
                np.count_nonzero(levels) - math.ceil(threshold * len(shingles)) + 1
            )
            if len(shingles) and prefix_length > 0:
                record["digest"] = digest = xxhash.xxh3_128_digest(shingles)
                if digest not in seen_digests:
                    seen_digests.add(digest)
                    record["typicality"] = (
                        levels.mean() + int.from_bytes(digest) / 2**148
                    )
                    record |= _compute_prefixes(
                        shingles[levels > 0],
                        levels[levels > 0],
                        prefix_length,
                        similarity.orders,
                    )
        yield pa.RecordBatch.from_pylist(records, _ORDERED_SET_SCHEMA)


def _compute_prefixes(
    shingles: np.ndarray, levels: np.ndarray, prefix_length: int, orders: int
) -> dict:
    """Compute the prefix filter columns for one shingle set.

    Ordering k sorts rarest first, by frequency levels that are 2**k times coarser, and breaks ties by its own hash.
    """
    sort_indices = [
        np.lexsort((mix64(shingles, order), levels >> order)) for order in range(orders)
    ]
    bitmasks = np.zeros(len(shingles), np.uint8)
    for order, indices in enumerate(sort_indices):
        bitmasks[indices[:prefix_length]] |= 1 << order
    return {
        "prefix": prefix_length,
        "shingles": shingles[sort_indices[0]].view(np.int64),
        "marks": bitmasks[sort_indices[0]].tobytes(),
    }
