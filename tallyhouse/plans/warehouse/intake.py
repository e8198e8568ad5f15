"""Pre-load jobs that restore text deliveries, profile source tables and check foreign keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.quality import find_orphan_keys, profile_source
from tallyhouse.plans.model import (
    EVENT_FILES_QUARANTINE,
    RESTORE_QUARANTINE,
    RESTORED_TABLES,
)
from tallyhouse.session import new_checkpoint_path, materialize, run_concurrently
from tallyhouse.sources.deliveries import (
    LOADED,
    write_landing_files,
    get_unknown_table_lines,
    read_landing_files,
    parse_valid_rows,
    get_rejected_lines,
)
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.tables import Warehouse

# Foreign keys between the raw tables, mapping each child column to its parent column.
FOREIGN_KEYS = {
    "game_details.game_id": "games.game_id",
    "game_details.team_id": "teams.team_id",
    "games.home_team_id": "teams.team_id",
    "web_events.device_id": "devices.device_id",
    "actor_history_import.actorid": "actor_films.actorid",
}


def restore_source_dump(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Restore a text delivery into one typed table per source and quarantine invalid lines.

    The delivery is read once and partitioned by table, so each table's job reads only its own partition.
    Returns the status of every line, read back from the stored tables.
    """
    partition_key = when(col("target_table").isin(*SOURCE_TABLES), col("target_table"))
    partitioned_lines = materialize(
        load_table(spark, source_dir, "dump_lines").withColumn("pile", partition_key),
        partition_by="pile",
    )
    warehouse = Warehouse(spark, target_dir)
    tables = {name: warehouse[spec] for name, spec in RESTORED_TABLES.items()}
    quarantine = warehouse[RESTORE_QUARANTINE]

    def get_table_lines(name: str | None) -> DataFrame:
        return partitioned_lines.filter(col("pile").eqNullSafe(name)).drop("pile")

    def restore_table(name: str) -> None:
        tables[name].write(parse_valid_rows(get_table_lines(name), name))

    def quarantine_rejected_lines() -> None:
        rejected_dfs = [
            get_rejected_lines(get_table_lines(name), name) for name in tables
        ]
        quarantine.write(
            reduce(
                DataFrame.unionByName,
                rejected_dfs,
                get_unknown_table_lines(get_table_lines(None)),
            )
        )

    run_concurrently(
        spark,
        [quarantine_rejected_lines, *[partial(restore_table, name) for name in tables]],
    )
    loaded_dfs = [
        table.read().selectExpr(
            "line_id",
            f"'{name}' AS target_table",
            f"'{LOADED}' AS status",
            "NULL AS bad_column",
        )
        for name, table in tables.items()
    ]
    return reduce(
        DataFrame.unionByName, loaded_dfs, quarantine.read().drop("line_text")
    )


def dump_events_typed_read(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write delivered event lines as text files to a new landing directory and read them with the declared schema.

    Malformed lines are quarantined with their raw text. Returns the typed rows.
    """
    landing_dir = landing_dir or new_checkpoint_path(spark, "landing")
    write_landing_files(
        load_table(spark, source_dir, "dump_lines"), "web_events", landing_dir
    )
    lines = read_landing_files(spark, "web_events", landing_dir)
    Warehouse(spark, target_dir)[EVENT_FILES_QUARANTINE].write(
        get_rejected_lines(lines, "web_events")
    )
    return parse_valid_rows(lines, "web_events")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the six source tables: row, null and distinct counts, and time ranges."""
    return profile_source(
        {name: load_table(spark, source_dir, name) for name in SOURCE_TABLES}
    )


def orphan_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List foreign key values that have no parent row, with the number of rows an inner join would drop for each."""

    def check_foreign_key(child_column: str, parent_column: str) -> DataFrame:
        (child_table, child_key), (parent_table, parent_key) = child_column.split(
            "."
        ), parent_column.split(".")
        orphan_keys = find_orphan_keys(
            load_table(spark, source_dir, child_table),
            child_key,
            load_table(spark, source_dir, parent_table),
            parent_key,
        )
        return orphan_keys.select(
            lit(child_column).alias("child_column"),
            col("orphan_key").cast("string"),
            "child_rows",
        )

    return reduce(
        DataFrame.unionByName,
        [check_foreign_key(child, parent) for child, parent in FOREIGN_KEYS.items()],
    )
