"""Test how often loads scan their inputs, and that shared scans stay correct for edge-case rows and after failures."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from tallyhouse import plans, streaming
from tallyhouse.operators import sieve
from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.plans import model
from tallyhouse.plans.games.fact import write_game_fact
from tallyhouse.plans.warehouse import erasure, sql
from tallyhouse.plans.warehouse.deliveries import apply_delivery
from tallyhouse.sources import tables
from tallyhouse.sources.raw import load_table
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    create_df,
    hit,
    jan,
    to_sorted_rows,
    write_rows,
    write_source_tables,
)
from tests.test_amendments import QUILL_DEVICE, build_dump_lines, film, game, line

NOTES_SPEC = tables.TableSpec("notes", {"id": "bigint", "year": "int"}, period="year")


def count_scanned_rows(rows) -> Counter:
    """Execute the DataFrame and return scanned row counts, keyed by each scan's first root path."""
    rows.toArrow()
    stack = [rows._jdf.queryExecution().executedPlan()]
    counts_by_path = Counter()
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith("Scan"):
            path = (
                node.relation().location().rootPaths().head().toString()
                if "parquet" in name
                else name
            )
            counts_by_path[path] += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif "QueryStage" in name:
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts_by_path


def track_rows_read(monkeypatch):
    """Track rows scanned by subsequent Parquet writes.

    Return a function that totals the rows read from paths containing a given substring.
    """
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        scan_counts.extend(count_scanned_rows(writer._df).items())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return lambda substring="": sum(
        row_count for path, row_count in scan_counts if substring in path
    )


def run_delivery(spark, source, target):
    apply_delivery(
        tables.Warehouse(spark, target), source, load_table(spark, source, "dump_lines")
    )


@pytest.mark.alone
def test_delivery_shares_scans_across_tables(
    spark, tmp_path, target, stored, monkeypatch
):
    corrections = [line(0, 0, 7), line(9, 0, 7)]
    delivery = build_dump_lines(
        actor_films=[film("f0", 1989, 9.0)],
        game_details=corrections,
        web_events=[hit(jan(1))],
    )
    films = [film(f"f{n}", 1989, 1.0) for n in range(10)]
    games = [game(n, 2020) for n in range(5)]
    game_details = [line(n % 5, n, 1) for n in range(20)]
    source = write_source_tables(
        tmp_path,
        actor_films=films,
        games=games,
        game_details=game_details,
        dump_lines=delivery,
    )
    plans.actors_snapshot_backfill(spark, source, target)
    plans.actors_history_backfill(spark, source, target)
    write_game_fact(tables.Warehouse(spark, target), source)
    get_rows_read = track_rows_read(monkeypatch)
    run_delivery(spark, source, target)
    rows_by_path = {
        "/dump_lines.": delivery,
        "/actor_films.": films,
        "/games.": games,
        "/fct_game_details/": game_details,
    }
    assert [get_rows_read(path) / len(rows) for path, rows in rows_by_path.items()] == [
        1,
        2,
        1,
        3,
    ]
    assert to_sorted_rows(stored(model.GAME_FACT).read().groupBy("m_pts").count()) == [
        (1, 19),
        (7, 1),
    ]


@pytest.mark.alone
@pytest.mark.parametrize("limit", ["_MAX_SORTED_BYTES", "_MAX_BROADCAST_KEYS"])
def test_file_group_rewrite_reads_only_its_own_keys(spark, stored, monkeypatch, limit):
    monkeypatch.setattr(tables, limit, 1)
    years = [None, 1, 2, 3]
    rows = [(key, year) for key in (None, 1, 1, 2, 3, 3) for year in years]
    table = stored(NOTES_SPEC)
    table.write(create_df(spark, "id bigint, year int", rows))
    get_rows_read = track_rows_read(monkeypatch)
    table.replace(create_df(spark, "id bigint", [(None,), (1,), (2,), (2,), (9,)]))
    deleted_key_count = 2 * len(years)
    assert get_rows_read("/stage-") <= 2 * deleted_key_count
    assert_same_rows(
        stored(NOTES_SPEC).read(), [row for row in rows if row[0] in (None, 3)]
    )


def test_invalid_lines_are_quarantined_unmodified(spark, tmp_path, target, stored):
    # Synthetic data: table names that would not round-trip through a partition path, and malformed lines.
    table_names = [
        None,
        "",
        "unknown",
        "Games",
        "a/b=c",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ]
    expected = [
        (n, name, "text", "unknown_table", None) for n, name in enumerate(table_names)
    ]
    expected += [(9, "games", text, "field_count", None) for text in (None, "", "")]
    delivery = [
        dict(zip(("line_id", "target_table", "line_text"), row)) for row in expected
    ]
    run_delivery(
        spark, write_source_tables(tmp_path / "odd", dump_lines=delivery), target
    )
    run_delivery(spark, write_source_tables(tmp_path / "empty"), target)
    assert_same_rows(stored(model.DELIVERY_QUARANTINE).read(), expected)


def test_history_catches_up_when_one_delivery_behind_snapshots(
    spark, tmp_path, target, stored
):
    first_correction = film("f", 1988, 9.0)
    second_correction = film("g", 1989, 6.5) | {"actorid": "b"}
    raw_films = [film("f", 1988, 1.0)]
    source = write_source_tables(
        tmp_path / "1",
        actor_films=raw_films,
        dump_lines=build_dump_lines(actor_films=[first_correction]),
    )
    plans.actors_history_backfill(spark, source, target)
    plans.actors_snapshot_restatement(spark, source, target)
    run_delivery(
        spark,
        write_source_tables(
            tmp_path / "2",
            actor_films=raw_films,
            dump_lines=build_dump_lines(actor_films=[second_correction]),
        ),
        target,
    )
    corrected_source = write_source_tables(
        tmp_path / "corrected", actor_films=[first_correction, second_correction]
    )
    assert_same_rows(
        stored(model.ACTORS).read(),
        plans.actors_snapshot_backfill(spark, corrected_source),
    )
    assert_same_rows(
        stored(model.ACTORS_HISTORY).read(),
        plans.actors_history_backfill(spark, corrected_source),
    )


def stream_batches(spark, tmp_path, target, *batches):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id, events in enumerate(batches):
        write_rows(input_dir / f"{batch_id}.parquet", "web_events", events)
    return streaming.stream_event_dedupe(
        spark, str(tmp_path), target, str(input_dir), batch_bytes=1
    )


@pytest.mark.alone
def test_stream_deduplicates_within_and_across_batches_using_shared_scans(
    spark, tmp_path, target, monkeypatch
):
    hits = [hit(jan(1 + n % 3), user_id=n) for n in range(200)]
    batches = [hits[:100] + hits[:5], hits[95:] + hits[-5:]]
    get_rows_read = track_rows_read(monkeypatch)
    assert stream_batches(spark, tmp_path, target, *batches).count() == len(hits)
    assert get_rows_read() - get_rows_read("/web_hits/") <= 4 * sum(map(len, batches))


def test_stream_deduplicates_hits_and_quarantines_every_undated_row(
    spark, tmp_path, target, stored
):
    null_row = dict.fromkeys(model.WEB_HITS_QUARANTINE.columns)
    undated_row = hit(jan(1), event_time=None, url="")
    hits = [
        hit(jan(1), url=None),
        hit(jan(1), url=""),
        hit(jan(2), None, None, device_id=None, url=None),
    ]
    batches = [
        [*hits, *hits, null_row, null_row, undated_row],
        [],
        [undated_row, undated_row],
        [hits[0], hits[2], hits[2], null_row],
    ]
    deduplicated_df = stream_batches(spark, tmp_path, target, *batches)
    assert_same_rows(
        deduplicated_df.drop("event_date"),
        [tuple(map(row.get, model.HIT_COLUMNS)) for row in hits],
    )
    expected_quarantined = [
        tuple(map(row.get, null_row)) for row in [null_row, undated_row] * 3
    ]
    assert_same_rows(stored(model.WEB_HITS_QUARANTINE).read(), expected_quarantined)


@pytest.mark.alone
@pytest.mark.parametrize(
    ("id_type", "collide"), [("bigint", False), ("int", False), ("bigint", True)]
)
def test_distinct_anti_join_handles_hash_collisions_and_mixed_key_types(
    spark, monkeypatch, id_type, collide
):
    if collide:
        monkeypatch.setattr(sieve, "_key_hash", lambda *_: xxhash64("text"))
    incoming_df = create_df(
        spark,
        "id bigint, text string",
        [(key, "a") for key in (None, None, 1, 2, 2, 3, 3)] + [(4, None)],
    )
    existing_df = create_df(
        spark,
        f"id {id_type}, text string",
        [(None, "a"), (2, "a"), (2, "a"), (4, None), (5, "b")],
    )
    assert_same_rows(
        null_safe_anti_join(incoming_df, existing_df, ["id", "text"], distinct=True),
        [(1, "a"), (3, "a")],
    )


def load_hosts(spark, source, target):
    plans.hosts_cumulated_backfill(spark, source, target, jan(3), jan(3))
    plans.host_activity_reduced_backfill(spark, source, target, jan(3))


@pytest.mark.alone
def test_erasure_recomputes_counts_once_for_both_host_tables(
    spark, tmp_path, target, monkeypatch
):
    hits = [hit(jan(1 + n % 3), user_id=n % 4) for n in range(24)]
    source = write_source_tables(tmp_path, web_events=hits)
    load_hosts(spark, source, target)
    get_rows_read = track_rows_read(monkeypatch)
    plans.warehouse_user_erasure(spark, source, target, keys=1)
    assert get_rows_read("/web_events.") == 2 * len(hits)


@pytest.mark.alone
def test_monthly_host_arrays_catch_up_after_partial_erasure_failure(
    spark, tmp_path, target, stored, monkeypatch
):
    source = write_source_tables(
        tmp_path, web_events=[hit(jan(n), user_id=n) for n in (1, 2, 3)]
    )
    load_hosts(spark, source, target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "_replace_slots", lambda *_: 1 / 0)
        plans.warehouse_user_erasure(spark, source, target, keys=1)
    plans.warehouse_user_erasure(spark, source, target, keys=2)
    assert to_sorted_rows(stored(model.HOSTS).read()) == [("h", [jan(3)], jan(3))]
    assert to_sorted_rows(stored(model.HOST_MONTHS).read()) == [
        ("h", jan(1), [0, 0, 1], [0, 0, 1])
    ]


def test_erasure_reports_emptied_snapshots_and_ignores_null_and_duplicate_ids(
    spark, tmp_path
):
    hits = [
        hit(jan(29)),
        hit(jan(29)),
        hit(jan(30), None),
        hit(jan(31), 2, None),
        hit(jan(1), 3, event_time=None),
    ]
    users_to_erase = [{"user_id": user_id} for user_id in (1, 1, None, 9)]
    source = write_source_tables(
        tmp_path,
        web_events=hits,
        devices=[QUILL_DEVICE],
        device_activity_import=users_to_erase,
    )
    report_df = plans.warehouse_user_erasure(spark, source)
    assert ("users_cumulated", jan(29), 1, 0, 0, 0) in to_sorted_rows(report_df)
    assert_same_rows(
        report_df,
        create_duckdb_connection(source)
        .sql(sql.WAREHOUSE_USER_ERASURE)
        .to_arrow_table(),
    )
