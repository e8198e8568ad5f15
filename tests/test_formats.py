"""Tests for text and JSON import and export, and for the CLI."""

from collections import defaultdict
from pathlib import Path

import pytest

from tallyhouse import plans
from tallyhouse.cli import JOBS, build_parser, main
from tallyhouse.plans import model
from tallyhouse.plans.users.sql import USER_DEVICES_UPSERT
from tallyhouse.plans.warehouse.delivery_sql import readable_rows_sql
from tallyhouse.sources.deliveries import write_landing_files, read_landing_files
from tallyhouse.sources.raw import load_table
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    hit,
    jan,
    read_rows,
    to_sorted_rows,
    parse_map_strict,
    write_source_tables,
)


def test_imported_maps_are_fully_merged_or_quarantined(
    spark, source_dir, target, stored
):
    existing_rows = (
        create_duckdb_connection(source_dir).sql(USER_DEVICES_UPSERT).fetchall()
    )
    expected_dates = defaultdict(
        set, {(user, browser): set(days) for user, browser, days in existing_rows}
    )
    rejected_rows = []
    for row in read_rows(source_dir, "device_activity_import"):
        user, text = row.values()
        if user is None or (entries := parse_map_strict(text)) is None:
            rejected_rows.append((user, text))
            continue
        for browser, day in entries:
            expected_dates[user, browser].add(day)
    merged = plans.user_devices_import_merge(spark, source_dir, target)
    assert_same_rows(
        merged, [(*key, sorted(days)) for key, days in expected_dates.items()]
    )
    assert_same_rows(
        stored(model.USER_DEVICES_QUARANTINE).read().drop("reason"), rejected_rows
    )


def test_landing_files_round_trip(spark, odd_dir, tmp_path):
    lines = load_table(spark, odd_dir, "dump_lines")
    landing_dir = str(tmp_path / "landed")
    write_landing_files(lines, "web_events", landing_dir)
    assert_same_rows(
        read_landing_files(spark, "web_events", landing_dir),
        lines.filter("target_table = 'web_events'"),
    )


def test_restored_tables_contain_typed_rows(spark, odd_dir, target, stored):
    plans.restore_source_dump(spark, odd_dir, target)
    for name, spec in model.RESTORED_TABLES.items():
        assert_same_rows(
            stored(spec).read(),
            create_duckdb_connection(odd_dir)
            .sql(readable_rows_sql(name))
            .to_arrow_table(),
        )


def test_export_fails_if_directory_exists(spark, odd_dir, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        plans.user_devices_json_export(spark, odd_dir, export_dir=str(tmp_path))


def test_every_job_has_cli_command():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "--source-dir", "raw"]).job == name for name in JOBS
    )
    assert all(name in parser.format_help() for name in JOBS)
    options = parser.parse_args(
        [
            "user_devices_upsert",
            "--source-dir",
            "raw",
            "--no-verify",
            "--batches",
            "..2023-01-02",
        ]
    )
    assert (options.verify, options.batches) == (False, [(None, jan(2))])
    assert parser.parse_args(
        ["user_snapshot_lookup", "--source-dir", "raw", "--keys", "7", "8"]
    ).keys == [7, 8]


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []


@pytest.mark.alone
def test_cli_runs_load_job(spark, tmp_path, target):
    source = write_source_tables(
        tmp_path / "raw", web_events=[hit(jan(1)), hit(jan(3))]
    )
    output = str(tmp_path / "out")
    main(
        [
            "hosts_cumulated_daily_load",
            "--source-dir",
            source,
            "--target-dir",
            target,
            "--day",
            "2023-01-02",
            "--output",
            output,
        ]
    )
    assert to_sorted_rows(spark.read.parquet(output)) == [("h", [jan(1)], jan(2))]
