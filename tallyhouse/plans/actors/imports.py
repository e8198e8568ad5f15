"""Validate, repair and incrementally load a manually maintained SCD Type 2 history from a legacy system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit

from tallyhouse.operators.dimensions import dimension_as_of
from tallyhouse.operators.facts import dedupe_rows
from tallyhouse.operators.history import (
    audit_intervals,
    classify_changes,
    repair_intervals,
    scd2_increment,
)
from tallyhouse.operators.quality import broken_rules, check_constraints
from tallyhouse.periods import FIRST_YEAR, LATEST_YEAR
from tallyhouse.plans.actors.dimension import (
    ACTOR_DIMENSION,
    actor_changes,
    get_actor_snapshot,
)
from tallyhouse.plans.actors.history import (
    KNOWN_ACTOR_RULE,
    TRACKED_COLUMNS,
    mark_known_actors,
)
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.model import (
    ACTORS_HISTORY,
    CHECKED_HISTORY,
    CHECKED_HISTORY_QUARANTINE,
    IMPORTED_HISTORY,
    IMPORTED_HISTORY_QUARANTINE,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Warehouse


def _is_valid_row(latest_year: int) -> Column:
    """Return a predicate for rows with an actor ID and a valid interval. It never evaluates to null."""
    return expr(
        f"""(actorid IS NOT NULL AND start_date >= {FIRST_YEAR} AND current_year <= {latest_year}
             AND coalesce(end_date, current_year) BETWEEN start_date AND current_year) IS TRUE"""
    )


def _get_valid_rows(imported_history: DataFrame, latest_year: int) -> DataFrame:
    """Return the valid rows, filling a null ``end_date`` with the row's load year."""
    return imported_history.filter(_is_valid_row(latest_year)).withColumn(
        "end_date", coalesce("end_date", "current_year")
    )


def actor_history_constraint_check(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate an imported history against the history table's constraints and count violations per rule.

    Valid rows are written to the checked history table. Invalid rows are quarantined with the rules they violate.
    """
    warehouse = Warehouse(spark, target_dir)
    valid_table = warehouse[CHECKED_HISTORY]
    quarantine = warehouse[CHECKED_HISTORY_QUARANTINE]
    rules = ACTORS_HISTORY.rules | KNOWN_ACTOR_RULE
    imported_history = mark_known_actors(
        load_table(spark, source_dir, "actor_history_import"),
        load_table(spark, source_dir, "actor_films"),
    )
    is_invalid = expr(
        "("
        + " OR ".join(f"({condition})" for condition in rules.values())
        + ") IS TRUE"
    )
    run_concurrently(
        spark,
        [
            lambda: valid_table.write(imported_history.filter(~is_invalid)),
            lambda: quarantine.write(
                imported_history.filter(is_invalid).withColumn(
                    "broken_rules", broken_rules(rules)
                )
            ),
        ],
    )
    checked_rows = quarantine.read().unionByName(
        valid_table.read(), allowMissingColumns=True
    )
    return check_constraints(
        checked_rows, {name: array_contains("broken_rules", name) for name in rules}
    )


def actor_history_interval_audit(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Find the actors whose imported history has gaps, overlaps or conflicting versions."""
    valid_rows = _get_valid_rows(
        load_table(spark, source_dir, "actor_history_import"), year
    )
    return (
        audit_intervals(
            valid_rows, ["actorid"], TRACKED_COLUMNS, through="current_year"
        )
        .filter("gaps > 0 OR `overlaps` > 0")
        .selectExpr(
            "actorid",
            "current_year",
            "int(gaps) AS gap_years",
            "int(`overlaps`) AS overlap_years",
            "int(conflicts) AS conflict_years",
        )
    )


def actor_history_repair(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Resolve overlaps in an imported history and merge adjacent intervals with the same tracked values."""
    valid_rows = _get_valid_rows(
        load_table(spark, source_dir, "actor_history_import"), year
    )
    return repair_intervals(
        valid_rows, ["actorid", "current_year"], TRACKED_COLUMNS
    ).select(*IMPORTED_HISTORY.columns)


def actor_change_classes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Classify actors as new, unchanged, changed or absent by comparing imported open rows with the new snapshot."""
    imported_history = load_table(spark, source_dir, "actor_history_import")
    open_rows = imported_history.filter(
        f"current_year = {year - 1} AND coalesce(end_date, current_year) = current_year"
    )
    latest_open_rows = dedupe_rows(
        open_rows.select("actorid", "start_date", *TRACKED_COLUMNS), ["actorid"]
    )
    return classify_changes(
        latest_open_rows,
        get_actor_snapshot(spark, source_dir, target_dir, year),
        ["actorid"],
        TRACKED_COLUMNS,
    )


def imported_history_increment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Extend an imported history by one year, handling open-ended rows and actors missing from the snapshot.

    Invalid rows from the previous load year are quarantined. Returns the stored history for ``year``.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[IMPORTED_HISTORY]
    quarantine = warehouse[IMPORTED_HISTORY_QUARANTINE]
    previous_history = load_table(spark, source_dir, "actor_history_import").filter(
        col("current_year") == year - 1
    )
    valid_history = (
        _get_valid_rows(previous_history, year)
        .select(*IMPORTED_HISTORY.columns)
        .distinct()
    )
    snapshot = dimension_as_of(
        actor_changes(load_amended_source(warehouse, source_dir, "actor_films")),
        ACTOR_DIMENSION,
        year,
    )
    updated_history = scd2_increment(
        valid_history, snapshot, ["actorid"], TRACKED_COLUMNS, year
    )
    run_concurrently(
        spark,
        [
            lambda: quarantine.write_snapshot(
                previous_history.filter(~_is_valid_row(year)), year - 1
            ),
            lambda: table.write_snapshot(
                updated_history.withColumn("current_year", lit(year)), year
            ),
        ],
    )
    return table.snapshot(year)
