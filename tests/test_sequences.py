"""Test consecutive runs, rolling metrics and sessionization against plain Python reference results.

Runs and rolling metrics are tested with no keys, some keys and all keys treated as hot keys.
"""

import random
from datetime import datetime, timedelta
from itertools import groupby
from statistics import fmean

import pytest

from tallyhouse.operators.sequences import (
    assign_sessions,
    add_rolling_metrics,
    find_consecutive_runs,
)
from tests.support import assert_same_rows, create_df, jan

SEQUENCE_SCHEMA = "id int, day date, game int, value int"
HOT_KEY_THRESHOLDS = [10_000, 50, 0]


def games(values):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([0, 0, 0, 0, *range(8)]),
            jan(rng.choice([9] * 6 + [*range(1, 20)])),
            game,
            rng.choice(values),
        )
        for game in range(400)
    ]
    return rows, [
        list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])
    ]


@pytest.mark.parametrize("hot_rows", HOT_KEY_THRESHOLDS)
def test_consecutive_runs(spark, hot_rows):
    rows, partitions = games([1] * 8 + [2, None, None])
    expected = []
    for partition in partitions:
        runs = [list(group) for _, group in groupby(partition, key=lambda row: row[3])]
        expected += [
            (run[0][0], n, run[0][3], run[0][1], run[-1][1], len(run), n == len(runs))
            for n, run in enumerate(runs, 1)
        ]
    assert_same_rows(
        find_consecutive_runs(
            create_df(spark, SEQUENCE_SCHEMA, rows),
            "id",
            "day",
            ["game"],
            "value",
            hot_rows,
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", HOT_KEY_THRESHOLDS)
def test_rolling_metrics(spark, hot_rows):
    rows, partitions = games([-3, 0, 7, 20, 2**31 - 1])
    expected = []
    for partition in partitions:
        for n, row in enumerate(partition):
            values = [window_row[3] for window_row in partition[: n + 1]]
            expected.append(
                (
                    *row,
                    sum(values),
                    fmean(values[-10:]),
                    (row[1] - partition[n - 1][1]).days if n else None,
                )
            )
    assert_same_rows(
        add_rolling_metrics(
            create_df(spark, SEQUENCE_SCHEMA, rows),
            "id",
            "day",
            ["game"],
            "value",
            10,
            hot_rows,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "start", [datetime(1969, 12, 31, 23, 29), datetime(2023, 9, 24, 1, 45)]
)
def test_sessions_split_when_gap_exceeds_idle_timeout(spark, start):
    timeout = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    second_session_start = start + 3 * timeout + epsilon
    expected = [(1, start + n * timeout, start) for n in (0, 0, 1, 2)] + [
        (1, second_session_start, second_session_start),
        (1, second_session_start + timeout, second_session_start),
        (2, start + timeout, start + timeout),
    ]
    hits_df = create_df(
        spark, "id int, moment timestamp_ntz", [row[:2] for row in expected]
    )
    assert_same_rows(assign_sessions(hits_df, "id", "moment", 30), expected)
