"""Tests for warehouse tables: atomic writes, partitioning, bucketing and file cleanup."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.activity_maps import build_activity_map, merge_activity_map
from tallyhouse.operators.bitmaps import roll_bitmaps
from tallyhouse.operators.date_lists import USER_DATES, backfill_dates, cumulate_dates
from tallyhouse.operators.dimensions import cumulate_dimension
from tallyhouse.operators.reduced import reduce_month_step
from tallyhouse.plans.actors.dimension import ACTOR_DIMENSION, actor_changes
from tallyhouse.plans.common import IntegrityError, audit
from tallyhouse.plans.daily import seed_dates
from tallyhouse.plans.hosts.reduced import aggregate_host_daily_metrics
from tallyhouse.plans.model import (
    ACTORS,
    HOST_MONTHS,
    USER_BITMAPS,
    USER_DEVICES,
    USERS,
)
from tallyhouse.plans.users.devices import is_in_date_ranges, upsert_activity_maps
from tallyhouse.session import (
    IterationState,
    materialize,
    get_checkpoint_dir,
    run_concurrently,
    temporary_stages,
)
from tallyhouse.sources.buckets import BUCKET_BYTES, compute_bucket_count, read_bucketed
from tallyhouse.sources.raw import load_events, load_table
from tallyhouse.sources.schemas import to_ddl
from tallyhouse.sources.tables import MissingSnapshotError, TableSpec, Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    jan,
    get_physical_plan,
    to_sorted_rows,
    settings,
)

SPEC = TableSpec(
    "things",
    {"id": "bigint", "name": "string", "year": "int"},
    "year",
    ("id", "year"),
    ("name",),
)


def things(spark, *rows):
    return create_df(spark, "id int, name string, year int", rows)


def test_new_table_is_empty_with_declared_schema(stored):
    table = stored(SPEC)
    assert not table.exists and table.periods == [] and table.read().isEmpty()
    assert dict(table.read().dtypes) == SPEC.columns
    for read in (table.require, lambda: table.snapshot(1)):
        with pytest.raises(MissingSnapshotError):
            read()


def test_write_snapshot_overwrites_only_target_partition_even_with_empty_input(
    spark, stored
):
    stored(SPEC).write(
        things(spark, (1, "a", 1), (2, "b", 2), (3, "c", 10), (4, "d", None))
    )
    unchanged_files = stored(SPEC).snapshot(10).inputFiles()
    stored(SPEC).write_snapshot(things(spark, (9, "z", 1)), 1)
    stored(SPEC).write_snapshot(things(spark), 2)
    assert to_sorted_rows(stored(SPEC).read()) == [
        (3, "c", 10),
        (4, "d", None),
        (9, "z", 1),
    ]
    assert stored(SPEC).periods == [None, 1, 2, 10]
    assert stored(SPEC).snapshot(10).inputFiles() == unchanged_files


def test_write_snapshot_rejects_rows_outside_target_partition(spark, stored):
    with pytest.raises(ValueError, match="outside the periods"):
        stored(SPEC).write_snapshot(things(spark, (1, "a", 2)), 1)
    assert not stored(SPEC).exists


def test_failed_write_preserves_previous_version(spark, stored):
    table = stored(SPEC)
    table.write(things(spark, (1, "a", 1), (2, "b", 1)), notes={"step": 1})
    failing_df = table.read().withColumn(
        "name", expr("IF(id = 2, raise_error('planted'), 'new')")
    )
    with pytest.raises(Exception, match="planted"):
        table.write_snapshot(failing_df, 1, {"step": 2})
    assert to_sorted_rows(stored(SPEC).read()) == [(1, "a", 1), (2, "b", 1)]
    assert stored(SPEC).notes == {"step": 1}


def test_write_can_overwrite_its_source_table(spark, stored):
    table = stored(SPEC)
    table.append(things(spark, (1, "a", 1)))
    original_df = table.read()
    table.write(original_df.withColumn("name", lit("b")))
    table.append(original_df)
    assert to_sorted_rows(original_df) == [(1, "a", 1)]
    assert to_sorted_rows(table.read()) == [(1, "a", 1), (1, "b", 1)]


def test_stale_writer_fails_on_version_conflict(spark, stored):
    first_writer = stored(SPEC)
    stale_writer = stored(SPEC)
    first_writer.write(things(spark, (1, "a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.write(things(spark, (2, "b", 1)))
    stale_writer.refresh()
    assert to_sorted_rows(stale_writer.read()) == [(1, "a", 1)]


def test_opening_table_with_mismatched_schema_fails(spark, stored):
    stored(SPEC).write(things(spark))
    with pytest.raises(ValueError, match="other columns"):
        stored(TableSpec("things", {"id": "string"}))


def test_paths_support_special_characters(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's 100% here"))[SPEC]
    table.write(things(spark, (1, "a", 1)))
    assert to_sorted_rows(table.read()) == [(1, "a", 1)]


def test_reclaim_deletes_only_unreferenced_files_from_current_run(
    spark, stored, target
):
    stored(SPEC).write(things(spark, (1, "earlier run", 1)))
    previous_run_files = list_data_files(target)
    table = stored(SPEC)
    table.write(things(spark, (1, "replaced", 1)))
    table.write(things(spark, (1, "current", 1)))
    table.reclaim()
    assert len(list_data_files(target)) == 2 and previous_run_files < list_data_files(
        target
    )
    assert [
        Path(folder.removeprefix("file:")) for folder in table.unused_folders()
    ] == [path.parent for path in previous_run_files]
    assert to_sorted_rows(table.read()) == [(1, "current", 1)]


def test_compaction_rewrites_only_fragmented_partitions(spark, stored):
    table = stored(SPEC)
    table.append(things(spark, (1, "a", 1), (2, "b", 2)), {"step": 1})
    table.append(things(spark, (3, "c", 1)))
    original_rows = to_sorted_rows(table.read())
    unchanged_files = table.snapshot(2).inputFiles()
    table.compact(max_folders=1)
    assert to_sorted_rows(table.read()) == original_rows and table.notes == {"step": 1}
    assert (
        len(table.snapshot(1).inputFiles()) == 1
        and table.snapshot(2).inputFiles() == unchanged_files
    )


def test_tables_can_be_queried_in_sql(spark, stored, target):
    stored(SPEC).write(things(spark, (1, "a", 1), (2, "b", 2)))
    session = spark.newSession()
    Warehouse(session, target).register_views([SPEC])
    assert to_sorted_rows(session.sql("SELECT name FROM things WHERE year = 2")) == [
        ("b",)
    ]


def test_audit_reports_constraint_violations_and_rejects_duplicate_keys(spark, stored):
    table = stored(SPEC)
    table.write(things(spark, (1, None, 1), (2, "a", 2), (2, "b", 2)))
    assert (
        audit(table, [1])
        == stored(SPEC).notes["audit"]
        == {"name_null": 1, "duplicate_key": 0}
    )
    with pytest.raises(IntegrityError):
        audit(table)


def test_bucket_count_doubles_with_data_size():
    assert [
        compute_bucket_count(size, 10) for size in (0, 79, 80, 159, 160, 10**9)
    ] == [0, 0, 16, 16, 32, 65536]


@pytest.mark.alone
def test_large_snapshots_are_bucketed_and_advance_without_shuffling_state(
    spark, sample_dir, target
):
    events_df = load_events(spark, sample_dir)
    table = Warehouse(spark, target, bucket_bytes=1000)[USERS]
    seed_dates(table, events_df, USER_DATES, jan(20))
    state_is_shuffled = []

    def build_next_snapshot(previous_df):
        snapshot_df = cumulate_dates(previous_df, events_df, USER_DATES, jan(day))
        plan_above_state_scan = get_physical_plan(snapshot_df).split("FileScan")[0]
        state_is_shuffled.append("Exchange" in plan_above_state_scan)
        return snapshot_df

    bucket_counts = []
    for day, bucket_bytes in zip(
        range(21, 26), [1000, BUCKET_BYTES, 1000, BUCKET_BYTES, BUCKET_BYTES]
    ):
        table = Warehouse(spark, target, bucket_bytes)[USERS]
        table.advance(jan(day - 1), jan(day), build_next_snapshot)
        files = table.snapshot(jan(day)).inputFiles()
        assert f"-{len(files)}buckets" in files[0], "one file per bucket"
        bucket_counts.append(len(files))
    assert (
        bucket_counts[0]
        == bucket_counts[1]
        < bucket_counts[2]
        == bucket_counts[3]
        == bucket_counts[4]
    )
    assert state_is_shuffled == [False] * 5
    assert_same_rows(
        table.read(), backfill_dates(events_df, USER_DATES, jan(20), jan(25))
    )
    assert spark.catalog.listTables() == []


@pytest.mark.alone
def test_bucketed_state_is_not_shuffled_when_shuffle_partitions_exceed_buckets(
    spark, sample_dir, tmp_path
):
    events_df = load_events(spark, sample_dir)
    devices_df = load_table(spark, sample_dir, "devices")
    changes_df = actor_changes(load_table(spark, sample_dir, "actor_films"))
    steps = [
        (
            USERS,
            lambda state_df: cumulate_dates(state_df, events_df, USER_DATES, jan(2)),
        ),
        (
            USER_BITMAPS,
            lambda state_df: roll_bitmaps(state_df, events_df, USER_DATES, jan(2)),
        ),
        (
            USER_DEVICES,
            lambda state_df: merge_activity_map(
                state_df, build_activity_map(events_df, devices_df)
            ),
        ),
        (
            ACTORS,
            lambda state_df: cumulate_dimension(
                state_df, changes_df, ACTOR_DIMENSION, 1975
            ),
        ),
        (
            HOST_MONTHS,
            lambda state_df: reduce_month_step(
                state_df, aggregate_host_daily_metrics(events_df), "host_name", jan(2)
            ),
        ),
    ]

    def shuffles_state(spec, step):
        state_df = read_bucketed(spark, str(tmp_path), spec.columns, spec.bucket_by, 16)
        return "Exchange" in get_physical_plan(step(state_df)).split("FileScan")[0]

    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert [spec.name for spec, step in steps if shuffles_state(spec, step)] == []


def test_bucketed_activity_map_merge_matches_full_rebuild(spark, sample_dir, tmp_path):
    events_df = load_events(spark, sample_dir)
    devices_df = load_table(spark, sample_dir, "devices")
    table = Warehouse(spark, str(tmp_path / "it's here"), bucket_bytes=1000)[
        USER_DEVICES
    ]
    for date_range in [(None, jan(20)), (jan(15), jan(25)), (jan(25), None)]:
        table.merge(
            partial(
                merge_activity_map,
                delta=build_activity_map(
                    events_df.filter(is_in_date_ranges([date_range])), devices_df
                ),
            )
        )
    assert "buckets" in table.read().inputFiles()[0]
    assert_same_rows(table.read(), build_activity_map(events_df, devices_df))


def test_activity_map_upsert_rewrites_only_files_with_changed_rows(spark, stored):
    def create_maps_df(*days_by_user):
        return create_df(
            spark,
            to_ddl(USER_DEVICES.columns),
            [(user, [("Quill", days)]) for user, days in days_by_user],
        )

    table = stored(USER_DEVICES)
    table.write(
        create_maps_df(*[(user, [jan(1)]) for user in range(8)]).repartitionByRange(
            4, "user_id"
        )
    )
    original_files = set(table.read().inputFiles())
    upsert_activity_maps(
        table, create_maps_df((0, [jan(2)]), (7, [jan(1)]), (8, [jan(1)]))
    )
    assert (
        len(original_files) == 4
        and len(original_files - set(table.read().inputFiles())) == 1
    )
    assert_same_rows(
        table.read(),
        create_maps_df(
            (0, [jan(1), jan(2)]), *[(user, [jan(1)]) for user in range(1, 9)]
        ),
    )


def test_replace_preserves_other_files_in_same_directory(spark, stored):
    table = stored(SPEC)
    table.write_snapshot(
        things(spark, *[(n, "old", None) for n in range(4)]).repartitionByRange(
            2, "id"
        ),
        None,
    )
    original_files = set(table.read().inputFiles())
    table.replace(
        things(spark, (0, None, None)).select("id"),
        things(spark, (0, "moved", 1)),
        notes={"step": 1},
    )
    table.reclaim()
    assert to_sorted_rows(stored(SPEC).read()) == [
        (0, "moved", 1),
        *[(n, "old", None) for n in (1, 2, 3)],
    ]
    (replaced_file,) = original_files - set(table.read().inputFiles())
    assert [Path(path).name for path in table.unused_folders()] == [
        Path(replaced_file).name
    ]
    table.replace(table.read().select("id"))
    assert (
        table.read().isEmpty()
        and table.periods == [None, 1]
        and table.notes == {"step": 1}
    )


def test_checkpoint_dir_uses_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_temporary_stages_deletes_only_files_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_stages(spark):
        inner_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, [lambda: materialize(spark.range(2))]),
        ]
        files = [
            Path(uri.removeprefix("file://"))
            for df in inner_dfs
            for uri in df.inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_iteration_state_retains_only_latest_checkpoint(spark):
    iteration_state = IterationState(spark)
    first_df = iteration_state.advance(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert to_sorted_rows(iteration_state.advance(first_df.filter("id > 1"))) == [(2,)]
    assert not any(path.exists() for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
