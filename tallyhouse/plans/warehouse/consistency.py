"""Cross-table consistency checks. Tables are loaded independently, so a missed restatement causes drift."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.activity_maps import explode_activity_map
from tallyhouse.operators.quality import count_overlap
from tallyhouse.operators.reduced import expand_days
from tallyhouse.periods import LATEST_DAY, LATEST_YEAR
from tallyhouse.plans.actors.history import TRACKED_COLUMNS
from tallyhouse.plans.model import (
    ACTORS,
    ACTORS_HISTORY,
    HOST_MONTHS,
    HOSTS,
    USER_DEVICES,
    USERS,
)
from tallyhouse.plans.warehouse.build import build_tables
from tallyhouse.sources.tables import Warehouse


def warehouse_consistency_check(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Reconcile pairs of tables that store the same facts, and count the records found on only one side.

    Current actor states and active host days must match exactly. An active user day may be missing
    from the activity maps if the device was unknown, but never from the date lists. If ``target_dir``
    is not set, a warehouse is built first.
    """
    warehouse = Warehouse(spark, target_dir)
    if not target_dir:
        build_tables(warehouse, source_dir, year, day)

    def explode_user_days(date_lists: DataFrame) -> DataFrame:
        return date_lists.selectExpr("user_id", "explode(dates_active) AS day").filter(
            col("day") <= day
        )

    current_versions = (
        warehouse[ACTORS_HISTORY].snapshot(year).filter(col("end_date") == year)
    )
    host_daily_metrics = expand_days(
        warehouse[HOST_MONTHS].require(), "host_name"
    ).filter(col("visit_date") <= day)
    comparisons = {
        (ACTORS.name, ACTORS_HISTORY.name): count_overlap(
            warehouse[ACTORS]
            .snapshot(year)
            .selectExpr("actorid", "actor AS actor_name", *TRACKED_COLUMNS),
            current_versions,
        ),
        (HOSTS.name, HOST_MONTHS.name): count_overlap(
            warehouse[HOSTS]
            .snapshot(day)
            .selectExpr("host_name", "explode(host_activity_datelist) AS visit_date"),
            host_daily_metrics.filter("hits > 0"),
        ),
        (USERS.name, USER_DEVICES.name): count_overlap(
            explode_user_days(warehouse[USERS].snapshot(day)),
            explode_user_days(explode_activity_map(warehouse[USER_DEVICES].require())),
        ),
    }
    labelled_counts = [
        counts.select(
            lit(left).alias("left_table"), lit(right).alias("right_table"), "*"
        )
        for (left, right), counts in comparisons.items()
    ]
    return reduce(DataFrame.union, labelled_counts)
