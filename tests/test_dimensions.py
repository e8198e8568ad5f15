"""Tests for tier classification, cumulative dimensions and SCD Type 2 history."""

import random

import pytest

from tallyhouse.operators.dimensions import classify_tier, dimension_as_of
from tallyhouse.operators.history import (
    expand_intervals,
    label_streaks,
    repair_intervals,
    scd2_backfill,
    scd2_increment,
)
from tallyhouse.plans.actors.dimension import (
    ACTOR_DIMENSION,
    actor_changes,
    build_actor_snapshots,
    load_actors_year,
)
from tallyhouse.plans.model import ACTORS
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.schemas import RAW_TABLES, to_ddl
from tests.support import assert_same_rows, create_df, to_sorted_rows

SNAPSHOT_SCHEMA = "id int, year int, tier string"
HISTORY_SCHEMA = "id int, tier string, start_date int, end_date int"


def test_classify_tier_uses_exact_mean(spark):
    cases = [
        ([8.0, 8.5], "star"),
        ([8.0], "good"),
        ([7.1, 6.9], "average"),
        ([8.3, 8.4, 7.3], "good"),
        ([7.000000000000001], "good"),
        ([6.0, None, float("nan"), float("inf")], "bad"),
        ([1e300, 1.0], "star"),
        ([None], None),
    ]
    ratings_df = create_df(
        spark,
        "id int, year int, rating double",
        [(n, 1, x) for n, (ratings, _) in enumerate(cases) for x in ratings],
    )
    tiers = classify_tier(ratings_df, "id", "year", "rating").select("id", "tier")
    assert to_sorted_rows(tiers) == [(n, tier) for n, (_, tier) in enumerate(cases)]


@pytest.mark.parametrize("ratings", [(1e20, -1e20, 27.0), (1e20, 27.0, -1e20)])
def test_classify_tier_raises_on_precision_loss_regardless_of_row_order(spark, ratings):
    ratings_df = create_df(
        spark, "id int, year int, rating double", [(1, 1, rating) for rating in ratings]
    )
    with pytest.raises(Exception, match="too large to be graded"):
        classify_tier(ratings_df, "id", "year", "rating").collect()


def test_classify_tier_accepts_custom_thresholds(spark):
    scores_df = create_df(
        spark,
        "id int, year int, score double",
        [(1, 1, 0.1), (1, 1, 0.2), (2, 1, 0.16)],
    )
    tiers = classify_tier(scores_df, "id", "year", "score", {"high": 0.15, "low": None})
    assert to_sorted_rows(tiers.select("id", "tier")) == [(1, "low"), (2, "high")]


def test_snapshots_forward_fill_films_and_tier_for_inactive_and_unrated_years(spark):
    films = create_df(
        spark,
        to_ddl(RAW_TABLES["actor_films"]),
        [
            ("Ann", "a", "Two", 1970, 1, 6.0, "f2"),
            ("Ann", "a", "One", 1970, 1, 9.0, "f1"),
            (None, "a", "Zero", 1972, None, None, "f0"),
            ("Ann", "namesake", "Zero", 1972, None, None, "f0"),
        ],
    )
    snapshots = build_actor_snapshots(films, 1972).select(
        "actorid", "current_year", "actor", "films.filmid", "quality_class", "is_active"
    )
    assert to_sorted_rows(snapshots) == [
        ("a", 1970, "Ann", ["f1", "f2"], "good", True),
        ("a", 1971, "Ann", ["f1", "f2"], "good", False),
        ("a", 1972, "Ann", ["f1", "f2", "f0"], "good", True),
        ("namesake", 1972, "Ann", ["f0"], None, True),
    ]


def test_yearly_loads_match_backfill_and_as_of_snapshot(spark, odd_dir, stored):
    films = load_table(spark, odd_dir, "actor_films")
    table = stored(ACTORS)
    for year in range(1970, 1974):
        load_actors_year(table, films, year)
    assert_same_rows(
        table.read(), build_actor_snapshots(films, 1973).select(*ACTORS.columns)
    )
    assert_same_rows(
        table.snapshot(1973),
        dimension_as_of(actor_changes(films), ACTOR_DIMENSION, 1973).select(
            *ACTORS.columns
        ),
    )


def test_scd2_starts_new_version_for_reverted_and_null_values(spark):
    tiers_by_key = {1: ["A", "A", "B", "A"], 2: ["A", None, None, "A"]}
    snapshots = create_df(
        spark,
        SNAPSHOT_SCHEMA,
        [
            (key, 1970 + n, tier)
            for key, tiers in tiers_by_key.items()
            for n, tier in enumerate(tiers)
        ],
    )
    streaks = label_streaks(snapshots, ["id"], "year", ["tier"])
    assert [row[-1] for row in to_sorted_rows(streaks)] == [0, 0, 1, 2, 0, 1, 1, 2]
    assert_same_rows(
        scd2_backfill(snapshots, ["id"], "year", ["tier"]),
        [
            (1, "A", 1970, 1971),
            (1, "B", 1972, 1972),
            (1, "A", 1973, 1973),
            (2, "A", 1970, 1970),
            (2, None, 1971, 1972),
            (2, "A", 1973, 1973),
        ],
    )


@pytest.mark.parametrize(
    ("split", "expected"),
    [(False, [(1, "A", 1, 3)]), (True, [(1, "A", 1, 1), (1, "A", 3, 3)])],
)
def test_scd2_backfill_splits_at_gaps_only_when_enabled(spark, split, expected):
    snapshots = create_df(spark, SNAPSHOT_SCHEMA, [(1, 1, "A"), (1, 3, "A")])
    assert_same_rows(
        scd2_backfill(snapshots, ["id"], "year", ["tier"], split_at_gaps=split),
        expected,
    )


def test_scd2_increment_extends_inserts_and_preserves_versions(spark):
    unchanged, changed, absent, open_ended, null_tier, new = range(6)
    history = [(key, "A", 1970, 1972) for key in (unchanged, changed, absent)]
    history += [
        (open_ended, "A", 1970, None),
        (null_tier, None, 1970, 1972),
        (changed, "B", 1968, 1969),
    ]
    tiers = {unchanged: "A", changed: "B", open_ended: "A", null_tier: None, new: "A"}
    snapshot = create_df(spark, "id int, tier string", tiers.items())
    assert_same_rows(
        scd2_increment(
            create_df(spark, HISTORY_SCHEMA, history), snapshot, ["id"], ["tier"], 1973
        ),
        [
            (unchanged, "A", 1970, 1973),
            (changed, "B", 1968, 1969),
            (changed, "A", 1970, 1972),
            (changed, "B", 1973, 1973),
            (absent, "A", 1970, 1972),
            (open_ended, "A", 1970, 1973),
            (null_tier, None, 1970, 1973),
            (new, "A", 1973, 1973),
        ],
    )


def test_scd2_increments_match_backfill_and_expand_to_original_snapshots(spark):
    rng = random.Random(3)
    rows = [
        (key, year, rng.choice(["A", "A", "B", None]))
        for key in range(40)
        for year in range(key % 5, 5)
    ]
    snapshots = create_df(spark, SNAPSHOT_SCHEMA, rows)
    history = create_df(spark, HISTORY_SCHEMA, [])
    for year in range(5):
        history = materialize(
            scd2_increment(
                history, snapshots.filter(f"year = {year}"), ["id"], ["tier"], year
            )
        )
    assert_same_rows(history, scd2_backfill(snapshots, ["id"], "year", ["tier"]))
    assert_same_rows(
        expand_intervals(history, "year").select("id", "year", "tier"), rows
    )


def test_repair_resolves_overlaps_keeps_gaps_and_is_idempotent(spark):
    history = create_df(
        spark,
        HISTORY_SCHEMA,
        [
            (1, "A", 1, 5),
            (1, "B", 3, 3),
            (1, "A", 6, 6),
            (1, "A", 8, 8),
            (1, "C", 9, 7),
        ],
    )
    repaired = repair_intervals(history, ["id"], ["tier"])
    assert_same_rows(
        repaired, [(1, "A", 1, 2), (1, "B", 3, 3), (1, "A", 4, 6), (1, "A", 8, 8)]
    )
    assert_same_rows(repair_intervals(repaired, ["id"], ["tier"]), repaired)
