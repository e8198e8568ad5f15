"""Tests that compare corpus-wide hash frequencies with an in-memory count."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm.census import MAX_FAN_OUT, REPORT, Census, FrequencyLevels
from tallyhouse.llm.words import mix64
from tallyhouse.llm.workers import ship_package


def hash_integers(numbers):
    return mix64(np.array(numbers, np.uint64), 0)


@pytest.mark.parametrize("spans", [(1,), (5, 1), (9, 3, 1)], ids=str)
def test_every_block_receives_corpus_wide_frequency_levels(spark, spans):
    ship_package(spark)
    rng = np.random.default_rng(0)
    census = Census(23, spans)
    block_hashes = [
        (block % 7 - 3, hash_integers([0] * 50 + [*rng.integers(3000, size=200)]))
        for block in range(20)
    ]
    block_hashes += [
        block_hashes[0],
        (8, hash_integers([])),
        (9, hash_integers([5000])),
    ]
    expected_counts = Counter(
        np.concatenate([hashes for _, hashes in block_hashes]).tolist()
    )
    reports = pa.Table.from_batches(
        [census.report(block, hashes) for block, hashes in block_hashes]
    )

    responses = census.answer(spark.createDataFrame(reports)).toArrow()
    for block, hashes in block_hashes:
        levels = FrequencyLevels(responses.filter(pc.field("block") == block))(
            census.keys(hashes)
        )
        assert levels.tolist() == [
            math.ceil(math.log2(expected_counts[value])) for value in hashes.tolist()
        ]


def test_empty_reports_produce_empty_result(spark):
    ship_package(spark)
    assert (
        Census(4, (2, 1)).answer(spark.createDataFrame(REPORT.empty_table())).isEmpty()
    )


@pytest.mark.parametrize(
    "owners", [1, MAX_FAN_OUT, MAX_FAN_OUT + 1, 250_000, 25_000_000]
)
def test_report_count_and_size_are_bounded_for_any_corpus_size(owners):
    hashes = hash_integers(range(500_000))
    reports = Census.among(owners).report(0, hashes)
    assert len(reports) <= MAX_FAN_OUT and reports.nbytes < 5 * len(hashes)
