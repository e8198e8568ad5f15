"""Tests for source mixing and sharding: exact budgets, exact shard sizes and randomness."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.llm import sharding
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tallyhouse.llm.sharding import communication_matrix, shuffle_into_shards
from tallyhouse.session import materialize
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, to_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    "middle": 1.5,
    None: 0.2,
    "blank": 1.0,
    "unwanted": 0.0,
    "absent": 9.0,
}
ROWS = [
    *[(n, generate_text(5 + n % 40, n), "hot") for n in range(300)],
    *[
        (300 + n, " " + generate_text(20, n).replace(". ", ".\n\t"), "middle")
        for n in range(90)
    ],
    *[(400, "the same row", None)] * 200,
    (None, generate_text(30, 1), "small"),
    (None, None, "small"),
    (401, " ", "blank"),
    (402, "not wanted", "unwanted"),
    (403, "not listed", "unlisted"),
]


def weights(spark):
    return create_df(
        spark,
        "source string, weight double",
        [*SOURCE_WEIGHTS.items(), ("hot", 0.5), ("middle", None)],
    )


def compute_redistributed_targets(source_sizes, share, max_epochs):
    targets, budget = dict.fromkeys(source_sizes, 0), share * sum(source_sizes.values())
    uncapped = {source for source in source_sizes if SOURCE_WEIGHTS.get(source)}
    while uncapped:
        budget_per_weight = budget / sum(SOURCE_WEIGHTS[source] for source in uncapped)
        targets |= {
            source: min(
                budget_per_weight * SOURCE_WEIGHTS[source],
                max_epochs * source_sizes[source],
            )
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] < budget_per_weight * SOURCE_WEIGHTS[source]
        }
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            capped and uncapped - capped,
        )
    return targets


@pytest.mark.parametrize(("share", "max_epochs"), [(0.5, 2), (0.01, 1), (9, 2.5)])
def test_each_source_is_sampled_to_its_exact_budget(spark, share, max_epochs):
    documents_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, ROWS))
    source_sizes = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len((text or "").split())
    plan = to_sorted_rows(plan_mix(documents_df, weights(spark), share, max_epochs))
    assert Counter(row[:3] for row in plan) == Counter(
        (key, doc_source, len((text or "").split())) for key, text, doc_source in ROWS
    )
    for source, target in compute_redistributed_targets(
        source_sizes, share, max_epochs
    ).items():
        source_rows = [row[2:] for row in plan if row[1] == source]
        assert all(
            row[1:3] == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(sampled_words for *_, sampled_words in source_rows) - target) <= 0.5
        )
        assert (
            sum(
                sampled_words % size > 0
                for size, *_, sampled_words in source_rows
                if size
            )
            <= 1
        )
        epochs = target / max(source_sizes[source], 1)
        assert all(
            math.floor(epochs) * size <= sampled_words <= math.ceil(epochs) * size
            for size, *_, sampled_words in source_rows
        )

    mixed_df = materialize(mix_sources(documents_df, weights(spark), share, max_epochs))
    planned_counts = Counter()
    actual_counts = Counter()
    original_texts = {key: text for key, text, _ in ROWS if text}
    for doc_id, *_, sampled_words in plan:
        planned_counts[doc_id] += sampled_words
    for doc_id, text in to_sorted_rows(mixed_df.select("doc_id", "text")):
        assert text.strip() and original_texts[doc_id].startswith(text)
        actual_counts[doc_id] += len(text.split())
    assert actual_counts == planned_counts
    assert_columns_preserved(mixed_df, "epoch")


def test_long_text_is_truncated_at_word_boundary(spark):
    documents_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, generate_text(200_000, 1), "hot")]
    )
    mixed_rows = to_sorted_rows(
        mix_sources(documents_df, weights(spark), 1.5, 2).select("epoch", "text")
    )
    assert [(epoch, len(text.split())) for epoch, text in mixed_rows] == [
        (0, 200_000),
        (1, 100_000),
    ]


def test_mix_depends_on_seed_but_not_row_order(spark):
    def build_plan(rows, seed):
        return to_sorted_rows(
            plan_mix(
                create_df(spark, DOCUMENT_SCHEMA, rows), weights(spark), 0.3, 2, seed
            )
        )

    assert build_plan(ROWS[::-1], 0) == build_plan(ROWS, 0) != build_plan(ROWS, 1)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "\U0001f600", None]
    documents_df = create_df(
        spark, "source string", [(source,) for source in sources[::-1] * 2]
    )
    assert dict(
        to_sorted_rows(assign_cyclic_weights(documents_df, (3, 1, 2, 7)))
    ) == dict(zip(sources, (3, 1, 2, 7, 3, 1)))


@pytest.mark.parametrize(("count", "shards"), [(1, 1), (5, 24), (1000, 3), (1001, 24)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, count, shards):
    rows = [
        (7, generate_text(100_000, 0)),
        *[(None, None) if n % 3 else (n, "") for n in range(count - 1)],
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(create_corpus_df(spark, rows)), shards
    )
    assert to_sorted_rows(sharded_df.select("shard", "slot")) == sorted(
        (n % shards, n // shards) for n in range(count)
    )
    assert Counter(to_sorted_rows(sharded_df.select("doc_id", "text"))) == Counter(rows)
    assert_columns_preserved(sharded_df, "shard", "slot")


def test_sharding_shuffles_once_and_is_independent_of_input_position(spark):
    input_df = materialize(spark.range(0, 8000, 1, 5))
    sharded_df = shuffle_into_shards(input_df, 4)
    ids, shards, slots = np.array(to_sorted_rows(sharded_df)).T
    assert get_physical_plan(sharded_df).split("FileScan")[0].count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    assert {
        row_count
        for _, row_count in to_sorted_rows(
            sharded_df.groupBy(spark_partition_id()).count()
        )
    } == {1000}
    output_buckets = shards * 5 + slots // 400
    for cells in (
        ids // 400 * 20 + output_buckets,
        output_buckets[1:] * 20 + output_buckets[:-1],
    ):
        assert 270 < np.square(np.bincount(cells, minlength=400) - 20).sum() / 20 < 460
    assert (
        to_sorted_rows(shuffle_into_shards(input_df, 4))
        == to_sorted_rows(sharded_df)
        != to_sorted_rows(shuffle_into_shards(input_df, 4, seed=1))
    )


def test_local_permutations_are_uniformly_distributed(spark):
    ranks = [
        sharding._permute_index(lit(index).cast("bigint"), lit(4), col("id"))
        for index in range(4)
    ]
    counts = Counter(to_sorted_rows(spark.range(4800).select(*ranks)))
    assert len(counts) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in counts
    )
    assert sum((count - 200) ** 2 / 200 for count in counts.values()) < 50


def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells():
    partition_sizes = np.array([30, 0, 50, 20])
    shard_sizes = np.array([10, 40, 0, 25, 25])
    samples = np.array(
        [
            communication_matrix(partition_sizes, shard_sizes, seed)
            for seed in range(1500)
        ]
    )
    assert (samples.sum(axis=2) == partition_sizes).all() and (
        samples.sum(axis=1) == shard_sizes
    ).all()
    expected_mean = np.outer(partition_sizes, shard_sizes) / 100
    assert samples.mean(axis=0) == pytest.approx(expected_mean, abs=0.2)
    assert samples.var(axis=0) == pytest.approx(
        expected_mean * np.outer(100 - partition_sizes, 100 - shard_sizes) / (100 * 99),
        rel=0.15,
    )


def test_communication_matrix_scales_to_hundreds_of_billions_of_rows():
    matrix = communication_matrix(np.full(3, 10**11), np.full(30, 10**10), 0)
    assert (matrix.sum(axis=0) == 10**10).all() and matrix == pytest.approx(
        10**10 / 3, rel=1e-3
    )
