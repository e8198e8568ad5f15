"""Date-list snapshot loads, shared by the user and host tables, which differ only in their columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_min, coalesce, col, greatest, lit

from tallyhouse.functions.containers import sorted_union
from tallyhouse.operators.date_lists import (
    DateListLayout,
    backfill_dates,
    cumulate_dates,
    dates_as_of,
    expand_snapshots,
)
from tallyhouse.periods import DAY, get_date_range
from tallyhouse.plans.common import audit
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table


def seed_dates(
    table: Table, events: DataFrame, layout: DateListLayout, day: date
) -> None:
    """Write the snapshot for ``day`` from the full event history, to seed the daily loads."""
    table.write_snapshot(dates_as_of(events, layout, day), day)


def load_daily_date_lists(
    table: Table, events: DataFrame, layout: DateListLayout, day: date
) -> None:
    """Write the snapshot for ``day``, reading only that day's events and the previous day's snapshot, which must exist."""
    table.advance(
        day - DAY, day, lambda previous: cumulate_dates(previous, events, layout, day)
    )


def store_all_dates(
    table: Table, events: DataFrame, layout: DateListLayout, start: date, end: date
) -> None:
    """Backfill the snapshots from ``start`` to ``end`` in one pass over the events."""
    table.write(backfill_dates(events, layout, start, end), get_date_range(start, end))


def restate_date_list_snapshots(
    table: Table, late_events: DataFrame, layout: DateListLayout
) -> DataFrame:
    """Merge late events into the stored snapshots, rewriting only files from the earliest affected day onward.

    The latest snapshot contains every known date, so earlier events are not reread.
    Returns the new or changed rows, with all dates added for each key in ``gained``.
    """
    days, dates = table.periods, col(layout.dates)
    late_dates = dates_as_of(late_events, layout, days[-1]).select(
        layout.key, dates.alias("late_dates")
    )
    updates = materialize(
        late_dates.join(table.snapshot(days[-1]), layout.key, "left")
        .select(
            layout.key,
            sorted_union(dates, col("late_dates")).alias(layout.dates),
            coalesce(array_except("late_dates", dates), "late_dates").alias("gained"),
        )
        .filter("size(gained) > 0")
    )
    restated = expand_snapshots(
        updates, layout, greatest(array_min("gained"), lit(days[0])), days[-1]
    )
    restated = restated.filter(col(layout.snapshot).isin(days))
    if earliest_new_date := updates.agg(F.min(array_min("gained"))).first()[0]:
        stale_days = [day for day in days if day >= earliest_new_date]
        table.replace(
            restated.select(layout.key, layout.snapshot), restated, within=stale_days
        )
    return restated


def run_daily_load(
    table: Table, events: DataFrame, layout: DateListLayout, day: date
) -> DataFrame:
    """Load, audit and return the snapshot for ``day``. A new table is first seeded with the previous day's snapshot."""
    if not table.exists:
        seed_dates(table, events, layout, day - DAY)
    load_daily_date_lists(table, events, layout, day)
    audit(table, [day])
    return table.snapshot(day)
