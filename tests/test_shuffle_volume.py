"""Shuffle volume of the loads when no table is small enough for an automatic broadcast join."""

import random
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import plans, streaming
from tallyhouse.operators import sieve
from tallyhouse.operators.dimensions import backfill_from_items, dimension_as_of
from tallyhouse.operators.facts import dedupe_rows, dedupe_wide_rows, upsert_rows
from tallyhouse.plans import model
from tallyhouse.plans.actors.dimension import ACTOR_DIMENSION, actor_changes
from tallyhouse.sources import tables
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.schemas import RAW_TABLES
from tests.support import (
    assert_same_rows,
    create_df,
    hit,
    to_sorted_rows,
    settings,
    write_rows,
    write_source_tables,
)

pytestmark = pytest.mark.alone

ROWS, TEXT_BYTES = 400, 4000
TOTAL_TEXT_BYTES = ROWS * TEXT_BYTES
NOTES_SPEC = tables.TableSpec(
    "notes", {"id": "bigint", "text": "string", "year": "int"}, period="year"
)
GAMES = [
    {"game_id": n, "game_date_est": date(2023, 1, 1), "season": 2020 + n % 2}
    for n in range(39)
]


def text(seed: int) -> str:
    # Synthetic payload of random hex digits, so shuffle compression cannot shrink it.
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


def films(num_actors: int) -> list[dict]:
    return [
        {
            "actorid": f"a{n % num_actors}",
            "film": text(n),
            "film_year": 1970 + n % 3,
            "rating": 7.0,
            "filmid": f"f{n}",
        }
        for n in range(ROWS)
    ]


def line(n: int, pts: int = 5) -> dict:
    return {
        "game_id": n % 40,
        "team_id": 1,
        "player_id": n,
        "player_name": text(n),
        "pts": pts,
    }


def measure_shuffle_bytes(rows) -> int:
    """Execute the DataFrame and return the total shuffle bytes written."""
    rows.toArrow()
    stack = [rows._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif "QueryStage" in name:
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return total_bytes


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the shuffle bytes of each Parquet write, with automatic broadcast joins disabled."""
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_bytes


def test_backfill_does_not_shuffle_films_once_per_snapshot(spark, tmp_path, shuffled):
    assert (
        plans.actors_snapshot_backfill(
            spark, write_source_tables(tmp_path, actor_films=films(10))
        ).count()
        > 190
    )
    assert sum(shuffled) < 2.5 * TOTAL_TEXT_BYTES


def test_backfill_splits_only_skewed_actors_across_partitions(spark, tmp_path):
    unskewed_films = [
        row | {"actorid": "few", "actor": name}
        for row, name in zip(films(1), [None, "Named", None])
    ]
    films_df = load_table(
        spark,
        write_source_tables(tmp_path, actor_films=films(1) + unskewed_films),
        "actor_films",
    )
    changes_df = actor_changes(films_df)
    snapshots_df = backfill_from_items(
        films_df, actor_changes, ACTOR_DIMENSION, 1979, 100
    )
    rows = (
        snapshots_df.selectExpr("actorid", "spark_partition_id() AS task", "films")
        .toArrow()
        .to_pylist()
    )
    skewed_task_count, unskewed_task_count = (
        len({row["task"] for row in rows if row["actorid"] == actor})
        for actor in ("a0", "few")
    )
    assert (
        skewed_task_count > 1
        and unskewed_task_count == 1
        and snapshots_df.count() == 20
    )
    for year in (1970, 1972, 1979):
        assert_same_rows(
            snapshots_df.filter(f"current_year = {year}"),
            dimension_as_of(changes_df, ACTOR_DIMENSION, year),
        )


@pytest.mark.parametrize(
    "limits", [{}, {"_MAX_BROADCAST_KEYS": 30}, {"_MAX_SORTED_BYTES": 1}]
)
def test_replace_does_not_shuffle_unchanged_rows(
    spark, stored, shuffled, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(tables, name, limit)
    rows = [(n, text(n), n % 4 or None) for n in range(ROWS)]
    schema = "id bigint, text string, year int"
    table = stored(NOTES_SPEC)
    table.write(create_df(spark, schema, rows))
    shuffled.clear()
    table.replace(spark.range(0, ROWS, 5), create_df(spark, schema, [(0, "new", 9)]))
    assert sum(shuffled) < 0.1 * TOTAL_TEXT_BYTES
    assert_same_rows(
        stored(NOTES_SPEC).read(), [(0, "new", 9), *[row for row in rows if row[0] % 5]]
    )


def test_game_fact_load_shuffles_unique_rows_only_for_games_join(
    spark, tmp_path, target, stored, shuffled
):
    source = write_source_tables(
        tmp_path, games=GAMES, game_details=[*map(line, range(ROWS)), line(0, pts=6)]
    )
    counts_by_points_df = (
        plans.game_fact_load(spark, source, target).groupBy("m_pts").count()
    )
    assert (
        to_sorted_rows(counts_by_points_df) == [(5, 389), (6, 1)]
        and stored(model.GAME_FACT_QUARANTINE).read().count() == 10
    )
    assert sum(shuffled) < 1.3 * TOTAL_TEXT_BYTES


@pytest.mark.parametrize("words", [1, 16, 1 << 19])
def test_bloom_filter_saturation_does_not_change_results(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    existing_rows = [(n % 300 or None, n) for n in range(ROWS)]
    new_rows = [(n or None, -1) for n in range(0, 500, 3)]
    state_df = create_df(spark, "id bigint, value int", existing_rows)
    assert_same_rows(dedupe_wide_rows(state_df, ["id"]), dedupe_rows(state_df, ["id"]))
    for id_type in ("bigint", "int"):
        merged_df = upsert_rows(
            state_df, create_df(spark, f"id {id_type}, value int", new_rows), ["id"]
        )
        assert_same_rows(
            merged_df,
            [row for row in existing_rows if row[0] is None or row[0] % 3] + new_rows,
        )


def test_game_fact_stream_ranks_only_rows_with_existing_keys(
    spark, tmp_path, target, shuffled
):
    source = write_source_tables(tmp_path, games=GAMES)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_rows(
        inbox / "a.parquet",
        "game_details",
        [*map(line, range(0, ROWS, 2)), line(1, pts=6)],
    )
    write_rows(
        inbox / "b.parquet",
        "game_details",
        [*map(line, range(1, ROWS, 2)), line(0, pts=7)],
    )
    fact_df = streaming.stream_game_fact(
        spark, source, target, str(inbox), batch_bytes=1
    )
    assert to_sorted_rows(fact_df.groupBy("m_pts").count()) == [
        (5, 388),
        (6, 1),
        (7, 1),
    ]
    assert sum(shuffled) < 1.3 * TOTAL_TEXT_BYTES


def test_event_dedupe_stream_shuffles_new_hits_only_to_partition_by_day(
    spark, tmp_path, target, shuffled
):
    hits = [
        hit(date(2023, 1, 1 + n % 3), user_id=n % 5 or None, url=text(n))
        for n in range(ROWS)
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_rows(inbox / "a.parquet", "web_events", hits[::2] + hits[:4])
    write_rows(inbox / "b.parquet", "web_events", hits[1::2] + hits[:4])
    deduped_df = streaming.stream_event_dedupe(
        spark, str(tmp_path), target, str(inbox), batch_bytes=1
    )
    assert_same_rows(
        deduped_df.select("user_id", "url"),
        [(row["user_id"], row["url"]) for row in hits],
    )
    assert sum(shuffled) < 1.3 * TOTAL_TEXT_BYTES


def test_restatement_compares_snapshots_without_shuffling_films(
    spark, tmp_path, target, shuffled
):
    existing_films = films(4)
    existing_films[1] |= {"rating": 0.0}
    corrections = [
        existing_films[0],
        existing_films[1] | {"rating": -0.0},
        existing_films[2] | {"votes": 0},
    ]
    tsv_lines = [
        "\t".join(str(row.get(name, r"\N")) for name in RAW_TABLES["actor_films"])
        for row in corrections
    ]
    dump_rows = [
        {"line_id": n, "target_table": "actor_films", "line_text": tsv_line}
        for n, tsv_line in enumerate(tsv_lines)
    ]
    source = write_source_tables(
        tmp_path, actor_films=existing_films, dump_lines=dump_rows
    )
    changes_df = plans.actors_snapshot_restatement(spark, source, target)
    expected = [
        ("a2", year, "updated", "average", "average", 100, 100)
        for year in range(1972, 1990)
    ]
    assert_same_rows(changes_df, expected)
    assert measure_shuffle_bytes(changes_df) < 0.1 * TOTAL_TEXT_BYTES
