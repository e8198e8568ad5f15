"""Running the loads against a lasting warehouse: reruns, restarts, restatements and quarantines."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import plans
from tallyhouse.plans import model
from tallyhouse.plans.common import IntegrityError, loaded_through
from tallyhouse.plans.hosts.date_lists import expire_snapshots
from tallyhouse.plans.hosts.reduced import check_array_lengths
from tallyhouse.plans.users import devices
from tallyhouse.plans.warehouse import build
from tallyhouse.plans.warehouse.catch_up import catch_up
from tallyhouse.plans.warehouse.delivery_sql import line_outcomes_sql
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import SourceSchemaError, load_events, load_table
from tallyhouse.sources.tables import MissingSnapshotError, Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_duckdb_connection,
    create_df,
    hit,
    jan,
    get_physical_plan,
    read_rows,
    to_sorted_rows,
    write_source_tables,
)

LOADS = [
    (plans.actors_yearly_load, model.ACTORS),
    (plans.actors_snapshot_backfill, model.ACTORS),
    (plans.actors_history_backfill, model.ACTORS_HISTORY),
    (plans.actors_history_increment, model.ACTORS_HISTORY),
    (plans.actors_history_restatement, model.ACTORS_HISTORY),
    (plans.actors_snapshot_restatement, model.ACTORS),
    (plans.imported_history_increment, model.IMPORTED_HISTORY),
    (plans.game_details_correction_upsert, model.GAME_LINES),
    (plans.game_fact_quarantine_replay, model.GAME_FACT),
    (plans.players_cumulated, model.PLAYERS),
    (plans.users_cumulated_daily_load, model.USERS),
    (plans.users_cumulated_late_restatement, model.USERS),
    (plans.user_bitmap_daily_roll, model.USER_BITMAPS),
    (plans.user_devices_upsert, model.USER_DEVICES),
    (plans.user_devices_import_merge, model.USER_DEVICES),
    (plans.hosts_cumulated_daily_load, model.HOSTS),
    (plans.host_activity_reduced_backfill, model.HOST_MONTHS),
    (plans.host_activity_late_upsert, model.HOST_MONTHS),
    (plans.restore_source_dump, model.RESTORED_TABLES["web_events"]),
]


def test_running_any_load_again_changes_nothing(spark, odd_dir, tmp_path):
    def run_twice(job, spec):
        target = str(tmp_path / job.__name__)
        versions = []
        for _ in range(2):
            job(spark, odd_dir, target)
            versions.append(Warehouse(spark, target)[spec].read().toArrow())
        assert versions[0].num_rows > 0, job.__name__
        assert_same_rows(*versions)

    run_concurrently(spark, [lambda load=load: run_twice(*load) for load in LOADS])


def test_a_daily_load_keeps_earlier_days_and_refuses_a_gap(
    spark, odd_dir, target, stored
):
    plans.users_cumulated_daily_load(spark, odd_dir, target, jan(5))
    plans.users_cumulated_daily_load(spark, odd_dir, target, jan(6))
    with pytest.raises(MissingSnapshotError, match="2023-01-07"):
        plans.users_cumulated_daily_load(spark, odd_dir, target, jan(8))
    assert stored(model.USERS).periods == [jan(4), jan(5), jan(6)]


def test_a_step_takes_the_past_from_the_snapshot_and_not_from_the_log(
    spark, tmp_path, target
):
    plans.users_cumulated_daily_load(
        spark,
        write_source_tables(tmp_path / "one", web_events=[hit(jan(1))]),
        target,
        jan(1),
    )
    second = write_source_tables(
        tmp_path / "two", web_events=[hit(jan(2)), hit(jan(1), user_id=2)]
    )
    assert to_sorted_rows(
        plans.users_cumulated_daily_load(spark, second, target, jan(2))
    ) == [(1, [jan(1), jan(2)], jan(2))]


def test_a_log_stored_by_day_is_pruned_to_the_day_loaded(spark, tmp_path):
    flat = write_source_tables(
        tmp_path / "flat",
        web_events=[hit(jan(1)), hit(jan(2)), hit(jan(2), event_time=None)],
    )
    load_events(spark, flat).write.parquet(
        str(tmp_path / "web_events.parquet"), partitionBy="event_date"
    )
    one_day = plans.host_daily_metrics(spark, str(tmp_path)).filter(
        "visit_date = DATE '2023-01-02'"
    )
    assert (
        "= 2023-01-02)"
        in get_physical_plan(one_day).split("PartitionFilters")[1].split("]")[0]
    )
    assert to_sorted_rows(one_day) == [("h", jan(2), 1, 1)]


def test_the_reduced_load_opens_a_new_month_and_refuses_a_gap(
    spark, tmp_path, target, stored
):
    february = date(2023, 2, 1)
    source = write_source_tables(
        tmp_path, web_events=[hit(jan(31)), hit(february), hit(february, user_id=None)]
    )
    plans.host_activity_reduced_backfill(spark, source, target, jan(31))
    january_files = stored(model.HOST_MONTHS).snapshot(jan(1)).inputFiles()
    loaded = plans.host_activity_reduced_daily_load(
        spark, source, target, february, february
    )
    assert to_sorted_rows(loaded) == [
        ("h", jan(1), [0] * 30 + [1], [0] * 30 + [1]),
        ("h", february, [2], [1]),
    ]
    assert stored(model.HOST_MONTHS).snapshot(jan(1)).inputFiles() == january_files
    with pytest.raises(MissingSnapshotError):
        plans.host_activity_reduced_daily_load(
            spark, source, target, date(2023, 2, 3), date(2023, 2, 3)
        )


def test_arrays_of_unequal_length_are_found(spark):
    with pytest.raises(IntegrityError):
        check_array_lengths(
            create_df(
                spark,
                "month_start date, hit_array array<int>",
                [(jan(1), [1]), (jan(1), [1, 2])],
            )
        )


def test_a_batch_is_verified_against_its_own_days_of_the_log(
    spark, odd_dir, target, stored
):
    assert not plans.user_devices_upsert(
        spark, odd_dir, target, batches=[(jan(1), jan(5))]
    ).isEmpty()
    assert stored(model.USER_DEVICES).notes["verified"] == {
        "stored_only": 0,
        "recomputed_only": 0,
    }
    assert stored(model.USER_DEVICES).notes["audit"]["duplicate_key"] == 0


def test_maps_that_miss_part_of_the_log_fail_verification(
    spark, tmp_path, target, stored
):
    def source(day):
        browser = {"device_id": 1, "browser_type": "Quill"}
        return write_source_tables(
            tmp_path / str(day), web_events=[hit(day)], devices=[browser]
        )

    plans.user_devices_upsert(spark, source(jan(1)), target)
    other = source(jan(2))
    log = load_events(spark, other)
    browsers = load_table(spark, other, "devices")
    with pytest.raises(IntegrityError, match="maps differ"):
        devices.verify_maps(stored(model.USER_DEVICES), log, browsers, [(None, None)])
    assert stored(model.USER_DEVICES).notes["verified"] == {
        "stored_only": 1,
        "recomputed_only": 1,
    }


@pytest.mark.parametrize(
    "lookup", [plans.user_snapshot_lookup, plans.user_devices_lookup]
)
def test_lookups_take_one_id_a_list_or_a_table_and_read_only_the_stored_rows(
    spark, tmp_path, target, lookup
):
    large = 2**62
    events = [hit(jan(1), user_id=large + n) for n in range(3)]
    browsers = [{"device_id": 1, "browser_type": "Quill"}]
    lookup(
        spark,
        write_source_tables(tmp_path, web_events=events, devices=browsers),
        target,
    )
    files = list_data_files(target)
    for keys in (
        large + 1,
        [large + 1, large + 1, 5],
        create_df(spark, "user_id bigint", [(large + 1,), (None,)]),
    ):
        assert [
            row[0]
            for row in to_sorted_rows(lookup(spark, "nowhere", target, keys=keys))
        ] == [large + 1]
    assert (
        lookup(spark, "nowhere", target, keys=[]).isEmpty()
        and list_data_files(target) == files
    )


def test_a_backfill_of_earlier_days_keeps_the_later_ones(
    spark, tmp_path, target, stored
):
    february = date(2023, 2, 1)
    first = write_source_tables(
        tmp_path / "one", web_events=[hit(jan(1)), hit(jan(3)), hit(february)]
    )
    plans.host_activity_reduced_backfill(spark, first, target, february)
    second = write_source_tables(tmp_path / "two", web_events=[hit(jan(2))] * 2)
    months = to_sorted_rows(
        plans.host_activity_reduced_backfill(spark, second, target, jan(2))
    )
    assert [row[2] for row in months] == [[0, 2, 1] + [0] * 28, [1]]
    assert loaded_through(stored(model.HOST_MONTHS)) == february


def build_rejected_lines_sql(table):
    return f"SELECT * EXCLUDE (fields, complete) FROM {line_outcomes_sql(table)} WHERE status != 'loaded'"


INVALID_IMPORT_SQL = """FROM actor_history_import WHERE current_year = 1988 AND (actorid IS NOT NULL AND start_date >= 1970
                     AND coalesce(end_date, 1988) BETWEEN start_date AND 1988) IS NOT TRUE"""


@pytest.mark.parametrize(
    ("job", "spec", "sql"),
    [
        (
            plans.imported_history_increment,
            model.IMPORTED_HISTORY_QUARANTINE,
            INVALID_IMPORT_SQL,
        ),
        (
            plans.game_details_correction_upsert,
            model.CORRECTIONS_QUARANTINE,
            build_rejected_lines_sql("game_details"),
        ),
        (
            plans.dump_events_typed_read,
            model.EVENT_FILES_QUARANTINE,
            build_rejected_lines_sql("web_events"),
        ),
    ],
    ids=["history", "corrections", "events"],
)
def test_a_quarantine_holds_each_rejected_row_once_after_two_runs(
    spark, odd_dir, target, stored, job, spec, sql
):
    for _ in range(2):
        job(spark, odd_dir, target)
    expected = create_duckdb_connection(odd_dir).sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(stored(spec).read().select(expected.column_names), expected)


def test_a_day_of_sketches_is_added_to_the_stored_days(spark, tmp_path, target, stored):
    plans.approx_host_monthly_visitors(
        spark, write_source_tables(tmp_path / "one", web_events=[hit(jan(1))]), target
    )
    second = write_source_tables(
        tmp_path / "two",
        web_events=[hit(jan(2)), hit(jan(2), user_id=2), hit(jan(3), user_id=3)],
    )
    assert to_sorted_rows(
        plans.approx_host_monthly_visitors(spark, second, target, jan(2))
    ) == [("h", jan(1), 3, 2)]
    assert stored(model.HOST_SKETCHES).periods == [jan(1), jan(2)]


@pytest.mark.parametrize(
    ("job", "spec", "rule"),
    [
        (plans.actors_yearly_load, model.ACTORS, "actor_null"),
        (plans.actors_history_backfill, model.ACTORS_HISTORY, "actor_name_null"),
        (plans.actors_history_increment, model.ACTORS_HISTORY, "actor_name_null"),
    ],
)
def test_actor_loads_report_the_rules_that_their_rows_break(
    spark, tmp_path, target, stored, job, spec, rule
):
    films = [
        {"actor": name, "actorid": str(name), "filmid": "f", "film_year": 1973}
        for name in ("Named", None)
    ]
    job(spark, write_source_tables(tmp_path, actor_films=films), target, 1973)
    assert {
        name: count for name, count in stored(spec).notes["audit"].items() if count
    } == {rule: 1}


def test_retention_lists_the_expired_days_that_an_earlier_run_stored(
    spark, odd_dir, target, stored
):
    plans.hosts_cumulated_backfill(spark, odd_dir, target, jan(10), jan(12))
    for _ in range(2):
        plans.snapshot_retention(spark, odd_dir, target, keep_latest=1)
        listed = [
            (name, path[-10:])
            for name, path in to_sorted_rows(stored(model.SUPERSEDED_FILES).read())
        ]
        assert listed == [
            ("hosts_cumulated", "2023-01-10"),
            ("hosts_cumulated", "2023-01-11"),
        ]


def test_restatement_rewrites_only_the_days_from_the_first_late_event(
    spark, tmp_path, target, stored
):
    timely = [hit(jan(1)), hit(jan(4), user_id=2)]
    late = [
        hit(jan(1), received_at=None),
        hit(jan(3), user_id=2, received_at=datetime(2023, 1, 9)),
    ]
    plans.users_cumulated_backfill(
        spark,
        write_source_tables(tmp_path / "timely", web_events=timely),
        target,
        jan(1),
        jan(4),
    )
    early_files = set(stored(model.USERS).read([jan(1), jan(2)]).inputFiles())
    source = write_source_tables(tmp_path / "all", web_events=timely + late)
    changes = plans.users_cumulated_late_restatement(
        spark, source, target, jan(1), jan(4)
    )
    assert to_sorted_rows(changes) == [
        (2, jan(3), [jan(3)], "inserted", 1),
        (2, jan(4), [jan(3), jan(4)], "updated", 1),
    ]
    assert set(stored(model.USERS).read([jan(1), jan(2)]).inputFiles()) == early_files
    assert_same_rows(
        stored(model.USERS).read(),
        plans.users_cumulated_backfill(spark, source, None, jan(1), jan(4)),
    )


def test_a_restated_history_equals_a_backfill_of_the_corrected_films(
    spark, tmp_path, target, stored
):
    def film(actor, year, rating):
        return {
            "actor": actor,
            "actorid": actor,
            "film": "T",
            "film_year": year,
            "votes": 1,
            "rating": rating,
            "filmid": "f",
        }

    corrections = [
        film("a", 1988, 1.0),
        film("a", 1987, 9.0),
        film("b", 1960, 5.0),
        film("new", 1989, 7.5),
    ]
    lines = [
        {
            "line_id": n,
            "target_table": "actor_films",
            "line_text": "\t".join(map(str, row.values())),
        }
        for n, row in enumerate(corrections)
    ]
    source = write_source_tables(
        tmp_path / "old",
        actor_films=[film(actor, 1988, 5.0) for actor in "abc"],
        dump_lines=lines,
    )
    plans.actors_history_restatement(spark, source, target)
    corrected = write_source_tables(
        tmp_path / "new", actor_films=[*corrections[1:], film("c", 1988, 5.0)]
    )
    assert_same_rows(
        stored(model.ACTORS_HISTORY).read(),
        plans.actors_history_backfill(spark, corrected),
    )


def test_replay_moves_lines_from_the_quarantine_and_rewrites_no_fact_file(
    spark, odd_dir, target, stored
):
    loaded = plans.game_fact_load(spark, odd_dir, target)
    outcomes = plans.game_fact_quarantine_replay(spark, odd_dir, target)
    fact = stored(model.GAME_FACT).read()
    key = ["game_id", "team_id", "player_id"]
    assert set(loaded.inputFiles()) < set(fact.inputFiles())
    assert (
        fact.count() == loaded.count() + outcomes.filter("status = 'released'").count()
    )
    still_held = (
        stored(model.GAME_FACT_QUARANTINE).read().filter("reason = 'no_dated_game'")
    )
    assert_same_rows(
        still_held.select(key).distinct(),
        outcomes.filter("status = 'waiting'").select(key),
    )


def test_checked_and_quarantined_rows_add_up_to_the_import(
    spark, odd_dir, target, stored
):
    plans.actor_history_constraint_check(spark, odd_dir, target)
    quarantined = stored(model.CHECKED_HISTORY_QUARANTINE).read()
    assert quarantined.filter("size(broken_rules) = 0").isEmpty()
    imported = [
        tuple(row.values()) for row in read_rows(odd_dir, "actor_history_import")
    ]
    assert_same_rows(
        stored(model.CHECKED_HISTORY).read().union(quarantined.drop("broken_rules")),
        imported,
    )


def test_reloading_a_day_of_the_event_fact_leaves_the_others(
    spark, tmp_path, target, stored
):
    first = write_source_tables(
        tmp_path / "one",
        web_events=[hit(jan(1)), hit(jan(2)), hit(jan(2), event_time=None)],
    )
    plans.web_events_fact_load(spark, first, target)
    fact = plans.web_events_fact_load(
        spark,
        write_source_tables(tmp_path / "two", web_events=[hit(jan(2))] * 3),
        target,
        jan(2),
    )
    assert to_sorted_rows(fact.select("event_date", "copies")) == [
        (jan(1), 1),
        (jan(2), 3),
    ]
    assert stored(model.EVENT_FACT_QUARANTINE).read().count() == 1


def test_retention_removes_expired_days_from_storage(spark, odd_dir, target, stored):
    kept = [jan(31), date(2023, 2, 2), date(2023, 2, 3)]
    plans.snapshot_retention(spark, odd_dir, target, jan(29), kept[-1], keep_latest=2)
    files = list_data_files(target)
    assert {path.parent.name for path in files} == {
        f"check_current_date={day}" for day in kept
    }
    assert (
        expire_snapshots(stored(model.HOSTS), 2) == []
        and list_data_files(target) == files
    )
    assert expire_snapshots(stored(model.HOSTS), 1) == [kept[1]]
    assert len(stored(model.HOSTS).unused_folders()) == 1
    with pytest.raises(ValueError, match="latest snapshot"):
        expire_snapshots(stored(model.HOSTS), 0)


def test_catch_up_resumes_at_the_first_unfinished_table_and_day(
    spark, odd_dir, target, stored
):
    events = load_events(spark, odd_dir)
    names = [spec.name for spec in (model.USERS, model.HOSTS, model.HOST_MONTHS)]
    last = date(2023, 2, 1)
    with pytest.raises(MissingSnapshotError):
        catch_up(Warehouse(spark, target), events, last)
    plans.daily_loads_catch_up(spark, odd_dir, target, jan(30), jan(30))
    steps = [(day, name) for day in (jan(31), last) for name in names]
    assert catch_up(Warehouse(spark, target), events, last, max_steps=1) == steps[:1]
    assert loaded_through(stored(model.HOST_MONTHS)) == jan(30)
    assert catch_up(Warehouse(spark, target), events, last) == steps[1:]
    assert catch_up(Warehouse(spark, target), events, last) == []
    assert_same_rows(
        stored(model.HOST_MONTHS).read(),
        plans.host_activity_reduced_backfill(spark, odd_dir, None, last),
    )
    assert_same_rows(
        stored(model.USERS).read(),
        plans.users_cumulated_backfill(spark, odd_dir, None, jan(29), last),
    )


def test_the_build_checks_the_sources_before_writing(spark, tmp_path, target):
    source = Path(write_source_tables(tmp_path / "source"))
    shutil.copy(source / "teams.parquet", source / "games.parquet")
    with pytest.raises(SourceSchemaError, match="games.game_id is missing"):
        plans.warehouse_build(spark, str(source), target)
    assert not Path(target).exists()


@pytest.mark.alone
def test_a_failed_build_names_its_job_and_resumes_into_a_warehouse_that_reports_can_use(
    spark, odd_dir, target, stored, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        build.BuildError, match="users_cumulated"
    ):
        patch.setattr(build, "seed_dates", lambda *_: 1 / 0)
        plans.warehouse_build(spark, odd_dir, target)
    assert (
        stored(model.GAME_FACT).exists
        and not stored(model.USERS).exists
        and not stored(model.HOST_MONTHS).exists
    )

    finished = list_data_files(f"{target}/{model.ACTORS.name}")
    resumed = plans.warehouse_build(spark, odd_dir, target)
    assert list_data_files(f"{target}/{model.ACTORS.name}") == finished
    assert stored(model.HOSTS).notes["audit"]["duplicate_key"] == 0
    assert_same_rows(resumed, plans.warehouse_build(spark, odd_dir))

    reports = [
        plans.actor_career_summary,
        plans.film_cast_tiers_as_of,
        plans.player_season_totals,
        plans.players_cumulated,
        plans.team_season_standings,
        plans.active_user_counts,
        plans.host_traffic_spikes,
    ]
    run_concurrently(
        spark,
        [
            lambda job=job: assert_same_rows(
                job(spark, odd_dir, target), job(spark, odd_dir)
            )
            for job in reports
        ],
    )

    plans.actors_history_restatement(spark, odd_dir, target)
    assert to_sorted_rows(plans.warehouse_consistency_check(spark, odd_dir, target))[0][
        3:
    ] != (0, 0)
    plans.actors_snapshot_restatement(spark, odd_dir, target)
    assert to_sorted_rows(plans.warehouse_consistency_check(spark, odd_dir, target))[0][
        3:
    ] == (0, 0)
