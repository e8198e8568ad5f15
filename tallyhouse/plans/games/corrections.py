"""Apply late deliveries to the stored box scores and the game fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.operators.facts import dedupe_rows, upsert_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.amendments import (
    accept_delivery,
    build_delivery_checkpoint,
    get_pending_rows,
    load_amended_source,
)
from tallyhouse.plans.common import quarantine_once
from tallyhouse.plans.games.fact import (
    FACT_SOURCE_COLUMN_MAP,
    BOX_SCORE_KEY,
    NO_DATED_GAME,
    build_game_fact,
    report_repeated_keys,
    write_game_fact,
    write_game_lines,
    get_rejected_box_scores,
)
from tallyhouse.plans.model import (
    CORRECTIONS_QUARANTINE,
    GAME_FACT,
    GAME_FACT_QUARANTINE,
    GAME_FACT_DUPLICATES,
    GAME_LINES,
)
from tallyhouse.session import materialize
from tallyhouse.sources.deliveries import get_rejected_lines
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Warehouse


def restate_game_lines(warehouse: Warehouse) -> None:
    """Upsert pending corrections into the deduplicated box scores."""
    table = warehouse[GAME_LINES]
    key = list(BOX_SCORE_KEY)
    if checkpoint := build_delivery_checkpoint(warehouse, table, "game_details"):
        corrections = get_pending_rows(warehouse, table, "game_details")
        superseded = (
            table.read().select(*key, "change_type").join(corrections, key, "left_semi")
        )
        change_type = expr(
            "IF(change_type IN ('kept', 'replaced'), 'replaced', 'inserted')"
        )
        delta = materialize(
            corrections.join(superseded, key, "left").withColumn(
                "change_type", change_type
            )
        )
        table.replace(delta.select(key), delta, notes=checkpoint)


def restate_game_fact(warehouse: Warehouse, source_dir: str) -> None:
    """Rebuild the fact rows for games with pending ``game_details`` or ``games`` deliveries.

    Existing rows come from the fact and quarantine tables, so the raw box scores are not read. Rows are
    written to the fact table before they are removed from quarantine, so the next run recovers from a
    failure between the two writes.
    """
    fact = warehouse[GAME_FACT]
    quarantine = warehouse[GAME_FACT_QUARANTINE]
    checkpoint = build_delivery_checkpoint(
        warehouse, quarantine, "game_details", "games"
    )
    if not checkpoint:
        return
    corrections, late_games = (
        get_pending_rows(warehouse, quarantine, name)
        for name in ("game_details", "games")
    )
    affected_game_ids = materialize(
        corrections.select("game_id").union(late_games.select("game_id")).distinct()
    )

    loaded_rows = fact.read().select(
        *[col(name).alias(source) for name, source in FACT_SOURCE_COLUMN_MAP.items()]
    )
    existing_rows = loaded_rows.unionByName(quarantine.read().drop("reason")).join(
        affected_game_ids, "game_id", "left_semi"
    )
    # The upsert reads the existing rows twice, so materialize the affected games first to avoid rescanning the fact table.
    details = materialize(
        upsert_rows(materialize(existing_rows), corrections, BOX_SCORE_KEY)
    )
    games = materialize(
        load_amended_source(warehouse, source_dir, "games").join(
            affected_game_ids, "game_id", "left_semi"
        )
    )
    fact.replace(affected_game_ids, build_game_fact(details, games))
    if warehouse[GAME_FACT_DUPLICATES].exists:
        report_repeated_keys(warehouse)
    quarantine.replace(
        affected_game_ids, get_rejected_box_scores(details, games), notes=checkpoint
    )


def game_details_correction_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections into the stored box scores and, if it exists, the fact table.

    The latest correction per key takes precedence. Returns the box-score rows. Their ``change_type`` records
    whether a row was kept, replaced or inserted since the table was built, so reapplying a delivery is idempotent.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[GAME_LINES]
    if not table.exists:
        write_game_lines(
            table, load_amended_source(warehouse, source_dir, "game_details")
        )

    delivery = load_table(spark, source_dir, "dump_lines")
    quarantine_once(
        warehouse[CORRECTIONS_QUARANTINE], get_rejected_lines(delivery, "game_details")
    )
    accept_delivery(warehouse, delivery, "game_details")
    restate_game_lines(warehouse)
    restate_game_fact(warehouse, source_dir)
    return table.read()


def game_fact_quarantine_replay(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined box-score rows whose games have since been delivered.

    Returns each box score that was quarantined for a missing or undated game, with status ``released`` or ``waiting``.
    """
    warehouse = Warehouse(spark, target_dir)
    quarantine = warehouse[GAME_FACT_QUARANTINE]
    if not (warehouse[GAME_FACT].exists and quarantine.exists):
        write_game_fact(warehouse, source_dir)

    quarantined_rows = quarantine.read().filter(col("reason") == NO_DATED_GAME)
    games = load_amended_source(warehouse, source_dir, "games").filter(
        "game_date_est IS NOT NULL"
    )
    accept_delivery(
        warehouse,
        load_table(spark, source_dir, "dump_lines"),
        "games",
        unless_in=games.select("game_id"),
    )
    restate_game_fact(warehouse, source_dir)

    games = load_amended_source(warehouse, source_dir, "games").filter(
        "game_date_est IS NOT NULL"
    )
    return lookup_join(
        dedupe_rows(quarantined_rows.select(*BOX_SCORE_KEY, "pts"), BOX_SCORE_KEY),
        games,
        "game_id",
        "left",
    ).selectExpr(
        *BOX_SCORE_KEY,
        "IF(game_date_est IS NULL, 'waiting', 'released') AS status",
        "game_date_est AS dim_game_date",
        "season AS dim_season",
        "team_id = home_team_id AS dim_is_playing_at_home",
        "pts AS m_pts",
    )
