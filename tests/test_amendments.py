"""Tests for successive warehouse deliveries, user erasures and nightly runs, including failure recovery and reloads."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import plans, streaming
from tallyhouse.plans import model
from tallyhouse.plans.warehouse import deliveries, erasure
from tallyhouse.plans.warehouse.build import latest_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    hit,
    jan,
    to_sorted_rows,
    write_source_tables,
)

ACTIVITY_TABLES = (model.USERS, model.HOSTS, model.USER_DEVICES, model.HOST_MONTHS)
QUILL_DEVICE = {"device_id": 1, "browser_type": "Quill"}


def film(filmid, year, rating):
    return {
        "actor": "A",
        "actorid": "a",
        "film_year": year,
        "votes": 1,
        "rating": rating,
        "filmid": filmid,
    }


def line(game_id, player_id, pts):
    return {"game_id": game_id, "team_id": 1, "player_id": player_id, "pts": pts}


def game(game_id, season):
    return {
        "game_id": game_id,
        "game_date_est": date(season, 12, 1),
        "season": season,
        "home_team_id": 1,
    }


def build_dump_lines(**tables):
    lines = [
        (
            name,
            "\t".join(
                r"\N" if row.get(column) is None else str(row[column])
                for column in SOURCE_TABLES[name]
            ),
        )
        for name, rows in tables.items()
        for row in rows
    ]
    return [
        {"line_id": n, "target_table": name, "line_text": text}
        for n, (name, text) in enumerate(lines)
    ]


def assert_same_tables(spark, one, other, specs, read=latest_rows):
    def assert_same_table(spec):
        assert_same_rows(
            read(Warehouse(spark, one)[spec]), read(Warehouse(spark, other)[spec])
        )

    run_concurrently(spark, [partial(assert_same_table, spec) for spec in specs])


def get_table_revisions(stored):
    return [stored(spec).revision for spec in model.CORE_TABLES]


@pytest.mark.alone
def test_deliveries_persist_after_failure_later_delivery_and_reload(
    spark, tmp_path, target, stored, monkeypatch
):
    hits = [hit(jan(5)), hit(jan(6), user_id=2, device_id=2)]
    source = write_source_tables(
        tmp_path / "raw",
        actor_films=[film("f", 1988, 1.0)],
        game_details=[line(1, 1, 10), line(1, 2, 20), line(2, 1, 30), line(3, 1, 40)],
        games=[game(1, 2020)],
        web_events=hits,
        devices=[QUILL_DEVICE],
    )
    late_device = {"device_id": 2, "browser_type": "Nib"}
    late_hits = [hit(jan(2)), hit(jan(5), user_id=3, host="i")]
    first_delivery = build_dump_lines(
        actor_films=[film("f", 1988, 9.0)],
        game_details=[line(1, 1, 7), line(2, 1, 3)],
        web_events=late_hits,
    )
    second_delivery = build_dump_lines(
        actor_films=[film("g", 1989, 6.5)],
        game_details=[line(1, 1, 5), line(None, 1, 1)],
        games=[game(1, 2021), game(2, 2020), {"game_id": 3}],
        devices=[late_device],
        teams=[{"team_id": 1}],
    )
    first_delivery, second_delivery = (
        write_source_tables(tmp_path / name, dump_lines=lines)
        for name, lines in (("1", first_delivery), ("2", second_delivery))
    )
    corrected_source = write_source_tables(
        tmp_path / "corrected",
        actor_films=[film("f", 1988, 9.0), film("g", 1989, 6.5)],
        game_details=[line(1, 1, 5), line(1, 2, 20), line(2, 1, 3), line(3, 1, 40)],
        games=[game(1, 2021), game(2, 2020)],
        web_events=hits + late_hits,
        devices=[QUILL_DEVICE, late_device],
    )
    expected_dir = str(tmp_path / "expected")
    for raw_dir, warehouse_dir in ((source, target), (corrected_source, expected_dir)):
        plans.hosts_cumulated_backfill(spark, raw_dir, warehouse_dir, jan(3), jan(5))
        plans.warehouse_build(spark, raw_dir, warehouse_dir)
    table_specs = (*model.CORE_TABLES, model.GAME_FACT_QUARANTINE)
    assert_matches_expected = partial(
        assert_same_tables,
        spark,
        target,
        expected_dir,
        table_specs,
        lambda table: table.read(),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "restate_months", lambda *_: 1 / 0)
        plans.warehouse_apply_deliveries(spark, source, target, first_delivery)
    plans.warehouse_apply_deliveries(spark, source, target, second_delivery)
    assert_matches_expected()
    expected_quarantined = [
        ("game_details", "incomplete"),
        ("games", "incomplete"),
        ("teams", "unused_table"),
    ]
    assert (
        to_sorted_rows(
            stored(model.DELIVERY_QUARANTINE).read().select("target_table", "status")
        )
        == expected_quarantined
    )

    revisions_before = get_table_revisions(stored)
    files_before = list_data_files(target)
    plans.warehouse_apply_deliveries(spark, source, target, first_delivery)
    assert (
        get_table_revisions(stored) == revisions_before
        and list_data_files(target) == files_before
    )
    plans.warehouse_build(spark, source, target)
    assert all(
        new > old for new, old in zip(get_table_revisions(stored), revisions_before)
    )
    assert_matches_expected()


@pytest.mark.parametrize(
    ("restate", "backfill", "spec"),
    [
        (
            plans.actors_history_restatement,
            plans.actors_history_backfill,
            model.ACTORS_HISTORY,
        ),
        (
            plans.actors_snapshot_restatement,
            plans.actors_snapshot_backfill,
            model.ACTORS,
        ),
    ],
)
def test_second_film_delivery_does_not_revert_first(
    spark, tmp_path, target, stored, restate, backfill, spec
):
    delivered_films = [film("f", 1988, 9.0), film("g", 1989, 6.5)]
    for row in delivered_films:
        tables = {
            "actor_films": [film("f", 1988, 1.0)],
            "dump_lines": build_dump_lines(actor_films=[row]),
        }
        restate(spark, write_source_tables(tmp_path / row["filmid"], **tables), target)
    assert_same_rows(
        stored(spec).read(),
        backfill(
            spark, write_source_tables(tmp_path / "both", actor_films=delivered_films)
        ),
    )


def test_corrections_and_late_games_update_fact_table_and_persist_after_reload(
    spark, tmp_path, target, stored
):
    source = write_source_tables(
        tmp_path,
        game_details=[line(1, 1, 10), line(2, 1, 30)],
        games=[game(1, 2020)],
        dump_lines=build_dump_lines(
            game_details=[line(1, 1, 4), line(1, 2, 6)], games=[game(2, 2021)]
        ),
    )

    def run_and_get_points(job):
        job(spark, source, target)
        return sorted(stored(model.GAME_FACT).read().toArrow()["m_pts"].to_pylist())

    assert run_and_get_points(plans.game_fact_load) == [10]
    assert run_and_get_points(plans.game_details_correction_upsert) == [4, 6]
    assert run_and_get_points(plans.game_fact_quarantine_replay) == [4, 6, 30]
    assert run_and_get_points(plans.game_fact_load) == [4, 6, 30]


def test_daily_run_matches_full_build_of_events_due_by_run_date(
    spark, tmp_path, target, stored
):
    feb_1 = date(2023, 2, 1)
    events_by_load_date = {
        jan(30): [hit(jan(29)), hit(jan(30), user_id=2, received_at=None)],
        jan(31): [
            hit(jan(31), received_at=datetime(2023, 1, 2)),
            hit(jan(29), received_at=datetime(2023, 1, 31)),
        ],
        feb_1: [
            hit(feb_1, host="i"),
            hit(jan(3), user_id=3, host="j", received_at=datetime(2023, 2, 1)),
        ],
    }

    def write_source_as_of(day):
        events = [
            event
            for load_date, batch in events_by_load_date.items()
            if load_date <= day
            for event in batch
        ]
        return write_source_tables(
            tmp_path / str(day), web_events=events, devices=[QUILL_DEVICE]
        )

    source = write_source_as_of(date.max)
    for day in (jan(31), feb_1):
        plans.warehouse_daily_run(spark, source, target, jan(31), day)
        plans.warehouse_build(
            spark, write_source_as_of(day), str(tmp_path / f"built-{day}"), day=day
        )
        assert_same_tables(
            spark, target, str(tmp_path / f"built-{day}"), ACTIVITY_TABLES
        )
    assert_same_rows(
        stored(model.HOSTS).read(),
        plans.hosts_cumulated_backfill(spark, source, None, jan(30), feb_1),
    )
    revisions_before = get_table_revisions(stored)
    plans.warehouse_daily_run(spark, source, target, jan(31), feb_1)
    assert get_table_revisions(stored) == revisions_before


def test_catch_up_matches_full_build_and_earlier_rebuild_is_rejected(
    spark, odd_dir, tmp_path, target
):
    plans.warehouse_build(spark, odd_dir, target, day=jan(30))
    plans.daily_loads_catch_up(spark, odd_dir, target, jan(31), date(2023, 2, 1))
    plans.warehouse_build(spark, odd_dir, str(tmp_path / "fresh"), day=date(2023, 2, 1))
    assert_same_tables(spark, target, str(tmp_path / "fresh"), ACTIVITY_TABLES)
    with pytest.raises(ValueError, match="already loaded through 2023-02-01"):
        plans.warehouse_build(spark, odd_dir, target, day=jan(30))


@pytest.mark.alone
def test_user_erasure_persists_after_reload_and_lists_superseded_files(
    spark, tmp_path, target, stored, monkeypatch
):
    retained_hits = [hit(jan(2), user_id=2), hit(jan(3), user_id=None)]
    source = write_source_tables(
        tmp_path / "raw",
        web_events=[*retained_hits, hit(jan(1)), hit(jan(2)), hit(jan(2), host="only")],
        devices=[QUILL_DEVICE],
        dump_lines=build_dump_lines(web_events=[hit(jan(4), host="delivered")]),
        device_activity_import=[
            {"user_id": 1, "device_activity_datelist": '{"Quill": ["2022-12-01"]}'}
        ],
    )
    plans.warehouse_apply_deliveries(spark, source, target)
    with pytest.raises(ValueError, match="name the users"):
        plans.warehouse_user_erasure(spark, source, target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "_replace_slots", lambda *_: 1 / 0)
        plans.warehouse_user_erasure(spark, source, target, keys=1)
    plans.warehouse_user_erasure(spark, source, target, keys=[1])

    superseded_paths = tuple(
        path.removeprefix("file:")
        for _, path in to_sorted_rows(stored(model.SUPERSEDED_FILES).read())
    )
    for path in list_data_files(target) - list_data_files(
        f"{target}/{model.ERASED_USERS.name}"
    ):
        has_erased_user = 1 in pq.ParquetFile(path).read().to_pydict().get(
            "user_id", []
        )
        assert not has_erased_user or str(path).startswith(superseded_paths)
    assert superseded_paths and all(Path(path).exists() for path in superseded_paths)

    expected_dir = str(tmp_path / "expected")
    revisions_before = get_table_revisions(stored)
    plans.warehouse_build(
        spark,
        write_source_tables(
            tmp_path / "others", web_events=retained_hits, devices=[QUILL_DEVICE]
        ),
        expected_dir,
    )
    plans.warehouse_user_erasure(spark, source, target, keys=1)
    assert get_table_revisions(stored) == revisions_before
    assert_same_tables(spark, target, expected_dir, ACTIVITY_TABLES)
    for load in (
        plans.warehouse_build,
        plans.user_devices_import_merge,
        streaming.stream_user_devices,
    ):
        load(spark, source, target)
    assert_same_tables(spark, target, expected_dir, ACTIVITY_TABLES)
