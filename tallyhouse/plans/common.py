"""Shared job helpers for audits, quarantine tables, progress metadata and calendar queries."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.date_lists import date_spine
from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.operators.quality import check_constraints
from tallyhouse.plans.model import SUPERSEDED_FILES
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Period, Table, Warehouse

log = logging.getLogger(__name__)

# A single ID, a list of IDs, or a DataFrame with a ``user_id`` column.
UserIds = int | Sequence[int] | DataFrame

_LOADED_THROUGH_KEY = "loaded_through"


class IntegrityError(RuntimeError):
    """Raised when a stored table violates a constraint that must hold regardless of source data quality."""


def audit(
    table: Table,
    periods: Iterable[Period] | None = None,
    rows: DataFrame | None = None,
    more_rules: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Count and log a table's rule violations, and store the counts in its metadata under ``audit``.

    Row-level violations can come from dirty source data, so they are only reported. Duplicate keys raise
    ``IntegrityError``. Pass ``rows`` to check instead of the stored rows when ``more_rules`` need extra columns.
    """
    spec = table.spec
    rows = table.read(periods) if rows is None else rows
    report = check_constraints(
        rows, spec.rules | dict(more_rules or {}), spec.key
    ).collect()
    violations = {row.rule_name: row.violations for row in report}
    table.annotate({"audit": violations})
    if failed_rules := {rule: count for rule, count in violations.items() if count}:
        log.warning(
            "%s: rules broken among %d rows: %s",
            spec.name,
            report[0].rows_checked,
            failed_rules,
        )
    if violations.get("duplicate_key"):
        raise IntegrityError(
            f"{spec.name} has {violations['duplicate_key']} surplus rows for its key {spec.key}"
        )
    return violations


def quarantine_once(table: Table, lines: DataFrame) -> None:
    """Append rejected lines to a quarantine table, skipping those already present."""
    if table.exists:
        lines = materialize(
            null_safe_anti_join(
                materialize(lines), table.read(), list(table.spec.columns)
            )
        )
        if lines.isEmpty():
            return
    table.append(lines)


def clean_and_report_superseded_files(
    warehouse: Warehouse, tables: Sequence[Table]
) -> None:
    """Delete unused files written by this run, and list those from earlier runs in ``superseded_files``."""
    report = warehouse[SUPERSEDED_FILES]
    remaining_paths = []
    for table in tables:
        table.reclaim()
        remaining_paths += [
            {"table_name": table.spec.name, "path": path}
            for path in table.unused_folders()
        ]
    if remaining_paths:
        log.warning(
            "%d superseded paths are still in storage; the table %s lists them",
            len(remaining_paths),
            report.spec.name,
        )
    if remaining_paths or report.exists:
        new_rows = pa.Table.from_pylist(
            remaining_paths, pa.schema(dict.fromkeys(report.spec.columns, pa.string()))
        )
        other_table_rows = report.read().filter(
            ~col("table_name").isin([table.spec.name for table in tables])
        )
        report.write(other_table_rows.union(warehouse.spark.createDataFrame(new_rows)))


def loaded_through(table: Table) -> date | None:
    """Return the table's last loaded date, as recorded with ``build_progress_metadata``."""
    day = table.notes.get(_LOADED_THROUGH_KEY)
    return date.fromisoformat(day) if day else None


def build_progress_metadata(through: date) -> dict[str, str]:
    """Build the metadata that records the last loaded date of a table that is not partitioned by day."""
    return {_LOADED_THROUGH_KEY: through.isoformat()}


def resolve_user_ids(
    spark: SparkSession, source_dir: str, keys: UserIds | None, keys_from: str | None
) -> DataFrame | None:
    """Return the distinct user IDs from ``keys``, or else from the raw table ``keys_from``. None if neither is given."""
    if keys is None and keys_from:
        keys = load_table(spark, source_dir, keys_from)
    elif keys is not None and not isinstance(keys, DataFrame):
        ids = pa.array([keys] if isinstance(keys, int) else keys, pa.int64())
        keys = spark.createDataFrame(pa.table({"user_id": ids}))
    return None if keys is None else keys.select("user_id").dropna().distinct()


def collect_distinct_periods(rows: DataFrame, period: Column | str) -> list[Period]:
    """Collect the distinct days, months or years in ``rows``. The result size is bounded by the date range."""
    return [value for (value,) in rows.select(period).distinct().collect()]


def build_date_spine(
    spark: SparkSession, start: date, end: date, column: str
) -> DataFrame:
    """Build one row per day, so that reports include days with no activity."""
    return date_spine(spark.range(0, 1, 1, 1), start, end, column).select(column)


def is_received_by(day: date) -> Column:
    """Return a predicate that checks whether an event reached the collector by the end of ``day``. Never null."""
    return coalesce(col("received_at").cast("date") <= day, lit(False))
