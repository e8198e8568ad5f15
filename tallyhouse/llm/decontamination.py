"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Documents and items are normalized to templates, and their short token windows are hash-joined. Windows that
match an item at the same document offset form an alignment. An alignment counts only if its slots are consistent:
each item value always maps to the same replacement, and distinct names stay distinct. This distinguishes a
re-parameterised question from text that merely uses the same wording for different facts.

Windows are also joined on their literal values, which catches copies that differ in case and items that are
almost entirely numeric. A size-bounded Bloom filter limits the join to candidate windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    least,
    lit,
    try_divide,
    when,
)

from tallyhouse.llm.addresses import (
    ADDRESS_COLUMNS,
    with_row_addresses,
    drop_rows_by_address,
)
from tallyhouse.llm.templates import (
    KIND_MASK,
    TokenKind,
    canonical_values,
    literal_values,
    tokenize,
)
from tallyhouse.llm.words import hash_windows
from tallyhouse.llm.workers import sanitize_text, ship_package, slice_by_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

_MIN_ITEM_TOKENS = 4
_MAX_FILTER_WORDS = 1 << 21
_WINDOW_SCHEMA = "key bigint, at bigint, tokens array<bigint>"


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if consistent windows of ``width`` tokens cover ``min_tokens`` of its tokens, or all of them.

    ``min_consistency`` is the fraction of an alignment's substitutions that must be conflict-free. It is
    below 1 because two numbers in an item may be equal by chance.

    Placeholders alone match any list of numbers or names. Unless enough tokens match verbatim, the overall
    match must therefore contain at least half a window of plain words, which need not be adjacent.
    """

    width: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per matching document and benchmark item, with ``doc_id``, ``item_id`` and match statistics.

    ``matched_tokens`` is how many of the ``item_tokens`` were found, ``first_token`` is where the match starts
    in the document, and ``changed_slots`` is the number of substituted values.

    Texts of any length are searched in full. Null and empty texts on either side never match, nor do items
    with fewer than four tokens. Each row is evaluated independently, even if it is a duplicate or has a null id.
    Duplicate items count once, and items that match equally well are all reported. Other columns are
    ignored. The result is empty if either the benchmark or the documents are empty.
    """
    return _match_benchmark_items(with_row_addresses(documents), benchmark, rule).drop(
        *ADDRESS_COLUMNS
    )


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Aggregate ``find_leaks`` per input row into match counts and ``contaminated`` and ``reparameterised`` flags."""
    addressed = with_row_addresses(documents)
    aggs = (
        "count(*) AS items",
        "sum(matched_tokens) AS tokens",
        "max(changed_slots) AS changes",
    )
    leak_stats = (
        _match_benchmark_items(addressed, benchmark, rule)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(*map(expr, aggs))
    )
    return addressed.join(leak_stats, list(ADDRESS_COLUMNS), "left").selectExpr(
        "row.doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(tokens, 0) AS matched_tokens",
        "coalesce(changes, 0) > 0 AS reparameterised",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a benchmark item, preserving all columns."""
    addressed = with_row_addresses(documents)
    return drop_rows_by_address(
        addressed, _match_benchmark_items(addressed, benchmark, rule)
    )


def _match_benchmark_items(
    addressed: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    spark = addressed.sparkSession
    ship_package(spark)
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    schema = f"item_id bigint, item_tokens bigint, verbatim boolean, {_WINDOW_SCHEMA}"
    item_windows = materialize(
        items.mapInArrow(partial(_extract_item_windows, width=rule.width), schema)
    )
    num_windows, widths = item_windows.agg(
        count("*"), collect_set(F.size("tokens"))
    ).first()
    bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_windows, num_windows))

    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    doc_windows = addressed.select(
        *ADDRESS_COLUMNS, doc_id, sanitize_text("row.text").alias("text")
    ).mapInArrow(
        partial(_extract_candidate_windows, widths=widths, bloom=bloom),
        f"block bigint, position bigint, doc_id bigint, {_WINDOW_SCHEMA}",
    )
    matches = lookup_join(
        doc_windows,
        item_windows.withColumnsRenamed({"at": "item_at", "tokens": "originals"}),
        "key",
    )
    return _evaluate_matches(matches, rule)


def _evaluate_matches(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Validate alignments, then aggregate the valid ones and all verbatim windows. Arrays grow only with item size."""
    pair_cols = [*ADDRESS_COLUMNS, "doc_id", "item_id", "item_tokens"]
    aligned = matches.selectExpr(
        *pair_cols,
        "verbatim",
        "at - item_at AS shift",
        "inline(arrays_zip(sequence(item_at, item_at + size(tokens) - 1), originals, tokens)) AS (place, old, new)",
    )
    binding = f"struct(old & {KIND_MASK} AS kind, old | {KIND_MASK} AS old, new | {KIND_MASK} AS new)"
    alignments = aligned.groupBy(*pair_cols, "shift").agg(
        expr(
            f"collect_set(struct(place, verbatim, (old & {KIND_MASK}) = {TokenKind.WORD} AS plain)) AS places"
        ),
        expr(
            f"collect_set({binding}) FILTER (WHERE (old & {KIND_MASK}) >= {TokenKind.NUMBER}) AS slots"
        ),
    )
    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == int(TokenKind.NAME))
    value_conflicts = F.size(slots) - F.size(array_distinct(slots["old"]))
    name_collisions = F.size(name_slots) - F.size(array_distinct(name_slots["new"]))
    num_consistent = F.size(slots) - value_conflicts - name_collisions
    is_consistent = (
        coalesce(try_divide(num_consistent, F.size(slots)), lit(1))
        >= rule.min_consistency
    )
    flagged = alignments.withColumn(
        "sound", is_consistent & array_contains("places.plain", True)
    )

    num_changed = when(
        col("sound"), F.size(F.filter(slots, lambda slot: slot["old"] != slot["new"]))
    ).otherwise(0)
    positions = flagged.withColumn("changed", num_changed).select(
        *pair_cols, "shift", "sound", "changed", inline("places")
    )
    matched_positions = positions.filter("sound OR verbatim")
    leaks = matched_positions.groupBy(*pair_cols).agg(
        F.size(collect_set("place")).alias("matched_tokens"),
        F.min(col("shift") + col("place")).alias("first_token"),
        F.max("changed").alias("changed_slots"),
        expr("size(collect_set(place) FILTER (WHERE verbatim)) AS quoted"),
        expr("size(collect_set(place) FILTER (WHERE plain)) AS words"),
    )
    has_enough_words = 2 * col("words") >= least("item_tokens", lit(rule.width))
    coverage = when(has_enough_words, col("matched_tokens")).otherwise(col("quoted"))
    return leaks.filter(coverage >= least("item_tokens", lit(rule.min_tokens))).drop(
        "quoted", "words"
    )


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield every item window in ``verbatim`` and template form. An item shorter than ``width`` is a single window."""
    for items in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        tokens, offsets = tokenize(items["text"])
        lengths = np.diff(offsets).astype(np.int64)
        items = items.select(["item_id"]).append_column(
            "item_tokens", pa.array(lengths)
        )
        widths = np.repeat(np.minimum(lengths, width), lengths)
        verbatim, templated = (
            items.append_column("verbatim", pa.repeat(flag, len(items)))
            for flag in (True, False)
        )
        for size in np.unique(widths[widths >= min(_MIN_ITEM_TOKENS, width)]):
            literals = hash_windows(literal_values(tokens), size)
            templates = hash_windows(canonical_values(tokens), size)
            mask = widths[: len(literals)] == size
            yield _build_window_batch(verbatim, tokens, offsets, size, literals, mask)
            yield _build_window_batch(
                templated,
                tokens,
                offsets,
                size,
                templates,
                mask & (templates != literals),
            )


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the Bloom filter."""
    for rows in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        tokens, offsets = tokenize(rows["text"])
        rows = rows.drop_columns("text")
        for width in widths:
            literals = hash_windows(literal_values(tokens), width)
            templates = hash_windows(canonical_values(tokens), width)
            yield _build_window_batch(
                rows,
                tokens,
                offsets,
                width,
                literals,
                _might_contain(bloom.value, literals),
            )
            is_candidate = _might_contain(bloom.value, templates) & (
                templates != literals
            )
            yield _build_window_batch(
                rows, tokens, offsets, width, templates, is_candidate
            )


def _build_window_batch(
    rows: pa.RecordBatch,
    tokens: np.ndarray,
    offsets: np.ndarray,
    width: int,
    keys: np.ndarray,
    mask: np.ndarray,
) -> pa.RecordBatch:
    """Return the windows selected by ``mask`` with their source row's columns, skipping any that span texts."""
    starts = np.flatnonzero(mask)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[row_indices + 1]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    window_tokens = (
        tokens[np.add.outer(starts, np.arange(width))].view(np.int64).ravel()
    )
    return (
        rows.take(row_indices)
        .append_column("key", pa.array(keys[starts].view(np.int64)))
        .append_column("at", pa.array(starts - offsets[row_indices]))
        .append_column(
            "tokens",
            pa.ListArray.from_arrays(np.arange(len(starts) + 1) * width, window_tokens),
        )
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB. A key's low bits select a word, and its top 12 select two bits in it."""
    words = np.zeros(min(4 << num_windows.bit_length(), _MAX_FILTER_WORDS), np.int64)
    bits = "shiftleft(1L, int(shiftrightunsigned(key, 58))) | shiftleft(1L, int(shiftrightunsigned(key, 52) & 63))"
    masks = (
        windows.groupBy(expr(f"key & {len(words) - 1} AS word"))
        .agg(expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom[keys.view(np.int64) & (len(bloom) - 1)]
    return ((words >> (keys >> 58)) & (words >> ((keys >> 52) & 63)) & 1).astype(bool)
