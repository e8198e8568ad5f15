"""Tests for streaming jobs: crash recovery, restarts and newly arriving files."""

import json
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import plans, streaming
from tallyhouse.plans import model
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.streaming import runner, sql
from tallyhouse.streaming.activity import get_current_user_flags, stream_date_lists
from tallyhouse.streaming.traffic import stream_host_monthly_activity
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    hit,
    jan,
    read_rows,
    to_sorted_rows,
    write_rows,
    write_source_tables,
)

NULL_EVENT_TIME_COUNT_SQL = "SELECT count(*) FROM web_events WHERE event_time IS NULL"
LATE_HIT_COUNT_SQL = f"SELECT sum(late_hits) FROM ({sql.STREAM_HOST_DAILY_CLOSE})"
INVALID_GAME_DETAIL_COUNT_SQL = """SELECT count(*) FROM game_details d WHERE team_id IS NULL OR player_id IS NULL
                OR NOT EXISTS (FROM games g WHERE g.game_id = d.game_id AND game_date_est IS NOT NULL)"""


@pytest.mark.alone
@pytest.mark.parametrize(
    ("job", "first_table", "side_table", "side_rows"),
    [
        (streaming.stream_user_devices, model.USER_DEVICES, None, None),
        (streaming.stream_user_date_lists, model.USER_DATE_LOG, None, None),
        (streaming.stream_host_activity_reduced, model.HOST_MONTHS, None, None),
        (
            streaming.stream_event_dedupe,
            model.WEB_HITS,
            model.WEB_HITS_QUARANTINE,
            NULL_EVENT_TIME_COUNT_SQL,
        ),
        (
            streaming.stream_host_daily_close,
            model.HOST_DAILY_CLOSE,
            model.LATE_EVENTS,
            LATE_HIT_COUNT_SQL,
        ),
        (
            streaming.stream_game_fact,
            model.GAME_FACT,
            model.GAME_FACT_QUARANTINE,
            INVALID_GAME_DETAIL_COUNT_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark,
    odd_dir,
    tmp_path,
    target,
    stored,
    monkeypatch,
    job,
    first_table,
    side_table,
    side_rows,
):
    source_table = "game_details" if job is streaming.stream_game_fact else "web_events"
    (tmp_path / "inbox").mkdir()
    for part in range(3):
        write_rows(
            tmp_path / "inbox" / f"{part}.parquet",
            source_table,
            read_rows(odd_dir, source_table)[part::3],
        )
    run_job = partial(
        job, spark, odd_dir, target, inbox=str(tmp_path / "inbox"), batch_bytes=1
    )
    original_commit = Table._commit

    def crash_in_second_batch(table, *args):
        table_existed = table.exists
        original_commit(table, *args)
        if table_existed and table.spec is first_table:
            raise OSError("planted crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted crash"
    ):
        patch.setattr(Table, "_commit", crash_in_second_batch)
        run_job()

    duckdb_conn = create_duckdb_connection(odd_dir)
    assert_same_rows(
        run_job(), duckdb_conn.sql(getattr(sql, job.__name__.upper())).to_arrow_table()
    )
    if side_table:
        assert (
            stored(side_table).read().count()
            == duckdb_conn.sql(side_rows).fetchall()[0][0]
            > 0
        )


def test_stream_reads_directory_in_place_and_picks_up_new_files(
    spark, tmp_path, target, stored
):
    events_dir = tmp_path / "web_events.parquet"
    events_dir.mkdir()
    write_rows(events_dir / "first.parquet", "web_events", [hit(jan(1)), hit(jan(2))])
    assert streaming.stream_event_dedupe(spark, str(tmp_path), target).count() == 2
    write_rows(
        events_dir / "second.parquet",
        "web_events",
        [hit(jan(1), received_at=None), hit(jan(3), user_id=None)],
    )
    assert streaming.stream_event_dedupe(spark, str(tmp_path), target).count() == 3
    stream_id = json.loads(
        Path(target, "_progress", model.WEB_HITS.name, "metadata").read_text()
    )["id"]
    assert stored(model.WEB_HITS).notes == {f"stream {stream_id}": 1}


def test_monthly_arrays_extend_to_latest_date_and_deduplicate_visitors(
    spark, tmp_path_factory, target
):
    inbox = tmp_path_factory.mktemp("inbox")
    warehouse = Warehouse(spark, target)
    february = date(2023, 2, 1)

    def process_batch(name, *events):
        write_rows(inbox / f"{name}.parquet", "web_events", events)
        stream_host_monthly_activity(
            runner.read_stream(spark, str(inbox), "web_events"), warehouse
        ).awaitTermination()
        return to_sorted_rows(warehouse[model.HOST_MONTHS].read())

    assert process_batch("a", hit(jan(2))) == [("h", jan(1), [0, 1], [0, 1])]
    assert process_batch("b", hit(jan(2)), hit(jan(3), host="i")) == [
        ("h", jan(1), [0, 2, 0], [0, 1, 0]),
        ("i", jan(1), [0, 0, 1], [0, 0, 1]),
    ]
    assert [len(row[2]) for row in process_batch("c", hit(february))] == [31, 1, 31]


@pytest.mark.parametrize(
    ("load", "stream"),
    [
        (plans.host_activity_reduced_backfill, streaming.stream_host_activity_reduced),
        (plans.game_fact_load, streaming.stream_game_fact),
    ],
)
def test_stream_rejects_table_populated_by_batch_load(
    spark, odd_dir, target, load, stream
):
    load(spark, odd_dir, target)
    with pytest.raises(ValueError, match="filled by batch loads"):
        stream(spark, odd_dir, target)


def test_stream_rejects_modified_or_different_source(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "raw", web_events=[hit(jan(1))])
    assert [
        streaming.stream_event_dedupe(spark, source, target).count() for _ in range(2)
    ] == [1, 1]
    for dir_name in ("raw", "other"):
        with pytest.raises(runner.SourceChangedError):
            streaming.stream_event_dedupe(
                spark,
                write_source_tables(tmp_path / dir_name, web_events=[hit(jan(2))] * 3),
                target,
            )


def test_game_fact_stream_rewrites_only_files_with_superseded_rows(
    spark, tmp_path, target, stored
):
    games = [{"game_id": 1, "game_date_est": jan(1), "season": 2022}]
    source = write_source_tables(tmp_path, games=games)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_and_list_files(name, *points_by_player):
        game_details = [
            {"game_id": 1, "team_id": 1, "player_id": player, "pts": pts}
            for player, pts in points_by_player
        ]
        write_rows(inbox / f"{name}.parquet", "game_details", game_details)
        return set(
            streaming.stream_game_fact(spark, source, target, str(inbox)).inputFiles()
        )

    first_files = ingest_and_list_files("a", (1, 10))
    second_files = ingest_and_list_files("b", (1, 9), (2, 5))
    assert first_files < second_files
    assert ingest_and_list_files("c", (2, 6)) & second_files == first_files
    assert to_sorted_rows(
        stored(model.GAME_FACT).read().select("dim_player_id", "m_pts")
    ) == [(1, 10), (2, 6)]


def test_running_stream_expires_activity_flags_of_inactive_users(
    spark, tmp_path, target
):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, target)
    inbox.mkdir()
    events_df = runner.read_stream(spark, str(inbox), "web_events")
    query = stream_date_lists(
        events_df, warehouse, every="100 milliseconds", unite_after=2
    )

    def process_event(name, event):
        write_rows(tmp_path / name, "web_events", [event])
        (tmp_path / name).rename(inbox / name)
        query.processAllAvailable()
        return to_sorted_rows(
            get_current_user_flags(Warehouse(spark, target)).drop("dates_active")
        )

    try:
        assert process_event("a.parquet", hit(jan(1))) == [
            (1, jan(1), True, True, True)
        ]
        assert process_event("b.parquet", hit(jan(8), user_id=2)) == [
            (1, jan(8), False, False, True),
            (2, jan(8), True, True, True),
        ]
        assert [row[2] for row in process_event("c.parquet", hit(jan(8)))] == [
            True,
            True,
        ]
        assert to_sorted_rows(warehouse[model.USER_DATE_LOG].read()) == [
            (1, [jan(1), jan(8)]),
            (2, [jan(8)]),
        ]
    finally:
        query.stop()
