"""Tests for deduplication, game fact table columns and data quality checks."""

from datetime import date
from itertools import permutations

from pyspark.sql.functions import col

from tallyhouse.functions.parsing import parse_playing_minutes, extract_domain
from tallyhouse.operators.facts import dedupe_rows, enrich_fact, flag_rate, upsert_rows
from tallyhouse.operators.quality import (
    array_length_histogram,
    check_constraints,
    find_duplicate_keys,
    find_orphan_keys,
    table_diff,
)
from tallyhouse.plans import game_fact_load
from tallyhouse.plans.model import (
    ACTORS_HISTORY,
    GAME_FACT,
    GAME_FACT_QUARANTINE,
    GAME_FACT_DUPLICATES,
)
from tallyhouse.sources.schemas import to_ddl
from tests.support import (
    assert_same_rows,
    create_df,
    to_sorted_rows,
    write_source_tables,
)


def test_dedupe_keeps_same_row_regardless_of_input_order(spark):
    duplicates = [("a", 5), ("z", 4), ("b", 5), ("zz", None)]
    rows = [
        (key, *values)
        for key, permutation in enumerate(permutations(duplicates))
        for values in permutation
    ] + [(None, "x", 9)]
    deduped_df = dedupe_rows(
        create_df(spark, "id int, name string, pts int", rows), ["id"], ["pts"]
    )
    assert to_sorted_rows(deduped_df) == [(key, "b", 5) for key in range(24)]


def test_duplicate_dimension_keys_do_not_fan_out_fact_rows(spark):
    fact = create_df(spark, "dim_team int", [(1,), (1,), (2,), (None,)])
    teams = create_df(
        spark, "team int, arena string", [(1, "A"), (1, "B"), (1, "B"), (None, "C")]
    )
    assert to_sorted_rows(enrich_fact(fact, teams, "dim_team", "team")) == [
        (1, 1, "B"),
        (1, 1, "B"),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    state = create_df(spark, "id int, v string", [(1, "a"), (2, "b")])
    delta = create_df(spark, "id int, v string", [(2, None), (3, "c")])
    upserted_df = upsert_rows(state, delta, ["id"])
    assert (
        to_sorted_rows(upserted_df)
        == to_sorted_rows(upsert_rows(upserted_df, delta, ["id"]))
        == [(1, "a"), (2, None), (3, "c")]
    )


def test_flag_rate_returns_percentage_of_all_rows(spark):
    fact = create_df(
        spark, "id int, flag boolean", [(1, True), (1, False), (1, False), (1, None)]
    )
    assert to_sorted_rows(flag_rate(fact, ["id"], "flag")) == [(1, 4, 1, 25.0)]


def test_parse_playing_minutes_requires_valid_format(spark):
    cases = {
        "12:30": 12.5,
        "12": 12.0,
        "0:90": 1.5,
        None: None,
        "x": None,
        "12:": None,
        "12:30\n": None,
        "１２": None,
    }
    df = create_df(spark, "text string", [(text,) for text in cases])
    assert_same_rows(
        df.withColumn("minutes", parse_playing_minutes(col("text"))), cases.items()
    )


def test_extract_domain_returns_last_two_labels(spark):
    cases = {
        " WWW.Ü.Test.:80 ": "ü.test",
        "a.b:80.": "a.b:80",
        "lone": "lone",
        "x.y..": "y.",
        " ": "",
        "a:": "a:",
    }
    hosts = create_df(spark, "host string", [(host,) for host in cases])
    assert_same_rows(
        hosts.withColumn("site", extract_domain(col("host"))), cases.items()
    )


def test_fact_load_quarantines_invalid_rows_reports_duplicates_and_is_idempotent(
    spark, tmp_path, target, stored
):
    day = date(2022, 1, 1)
    source = write_source_tables(
        tmp_path,
        games=[
            {"game_id": 1, "game_date_est": day, "season": 2021},
            {"game_id": 2, "game_date_est": day},
            {"game_id": 3},
        ],
        game_details=[
            {"game_id": game, "team_id": 7, "player_id": player}
            for game, player in [(1, 5), (1, 5), (2, 5), (3, 5), (4, 5), (1, None)]
        ],
    )
    for _ in range(2):
        assert game_fact_load(spark, source, target).count() == 2
    assert stored(GAME_FACT).periods == [None, 2021]
    assert to_sorted_rows(stored(GAME_FACT_DUPLICATES).read()) == [(day, 7, 5, 2)]
    quarantined = stored(GAME_FACT_QUARANTINE).read().select("game_id", "reason")
    assert to_sorted_rows(quarantined) == [
        (1, "null_id"),
        (3, "no_dated_game"),
        (4, "no_dated_game"),
    ]


def test_check_constraints_counts_each_violation_once(spark):
    rows = [
        ("a", "Ann", None, None, 1970, None, 1970),
        ("a", "Ann", "good", True, 1970, 1970, 1970),
        ("b", None, "great", True, 1969, 1968, 1970),
        ("c", "Cy", "bad", True, 1975, 1975, 1974),
        ("d", "Di", "bad", True, None, 1975, None),
    ]
    report = check_constraints(
        create_df(spark, to_ddl(ACTORS_HISTORY.columns), rows),
        ACTORS_HISTORY.rules,
        ACTORS_HISTORY.key,
    )
    assert_same_rows(
        report, [(rule, 1, 5) for rule in [*ACTORS_HISTORY.rules, "duplicate_key"]]
    )


def test_duplicates_orphans_and_array_lengths(spark):
    child = create_df(
        spark,
        "id int, slots array<int>",
        [(1, [1]), (2, [1, 2]), (2, [3, 4]), (None, None)],
    )
    parent = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert to_sorted_rows(find_duplicate_keys(child, ["id"])) == [(2, 2)]
    assert to_sorted_rows(find_orphan_keys(child, "id", parent, "key")) == [(2, 2)]
    assert to_sorted_rows(array_length_histogram(child, "slots")) == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]


def test_diff_compares_maps_by_content(spark):
    schema = "id int, content map<string,int>"
    left = create_df(
        spark,
        schema,
        [(1, [("a", 1), ("b", 2)]), (2, [("a", 1)]), (2, [("a", 1)]), (None, None)],
    )
    right = create_df(
        spark,
        schema,
        [(1, [("b", 2), ("a", 1)]), (2, [("a", 9)]), (None, None), (3, [])],
    )
    assert to_sorted_rows(table_diff(left, right).select("id", "side")) == [
        (2, "left_only"),
        (2, "right_only"),
        (3, "right_only"),
    ]
