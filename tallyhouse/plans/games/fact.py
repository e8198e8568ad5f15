"""The player-game fact table: one row per game, team and player, partitioned by season.

Deduplication keeps the box-score row with the most points per key, using the other columns as
tie-breakers. For duplicate games, it keeps the row with the latest date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.parsing import parse_playing_minutes
from tallyhouse.operators.facts import build_fact, dedupe_rows, enrich_fact
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import find_duplicate_keys
from tallyhouse.operators.sieve import Sieve
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.common import audit
from tallyhouse.plans.model import (
    GAME_FACT,
    GAME_FACT_QUARANTINE,
    GAME_FACT_DUPLICATES,
    GAME_LINES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.schemas import BOX_SCORE_STAT_COLUMNS
from tallyhouse.sources.tables import Table, Warehouse

BOX_SCORE_KEY = ("game_id", "team_id", "player_id")
BOX_SCORE_RANK_COLUMNS = ("pts",)
# Analysts treat this as the fact table's key, but it is not unique when a team plays twice on one date.
DAILY_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")
NO_DATED_GAME = "no_dated_game"

# Maps each absence flag to the code in ``comment_text`` that sets it.
ABSENCE_CODES = {
    "dim_did_not_play": "DNP",
    "dim_did_not_dress": "DND",
    "dim_not_with_team": "NWT",
}

# Maps pass-through fact columns to their source columns, in the raw table's column order.
FACT_SOURCE_COLUMN_MAP = {
    "game_id": "game_id",
    "dim_team_id": "team_id",
    "dim_player_id": "player_id",
    "dim_player_name": "player_name",
    "dim_player_start_position": "start_position",
    "source_comment": "comment_text",
    "source_minutes": "min_text",
    **{f"m_{stat}": stat for stat in BOX_SCORE_STAT_COLUMNS},
}
ANALYST_COLUMNS = tuple(
    name for name in GAME_FACT.columns if name.startswith(("dim_", "m_"))
)
POINTS_COLUMNS = (
    "game_id",
    "dim_game_date",
    "dim_season",
    "dim_team_id",
    "dim_player_id",
    "dim_is_playing_at_home",
    "m_pts",
)


def _build_fact_columns() -> dict[str, Column]:
    return {
        **{name: col(source) for name, source in FACT_SOURCE_COLUMN_MAP.items()},
        "dim_game_date": col("game_date_est"),
        "dim_season": col("season"),
        "dim_is_playing_at_home": expr("team_id = home_team_id"),
        **{
            flag: expr(f"contains(comment_text, '{code}') IS TRUE")
            for flag, code in ABSENCE_CODES.items()
        },
        "m_minutes": parse_playing_minutes(col("min_text")),
    }


def build_game_fact(
    details: DataFrame,
    games: DataFrame,
    columns: Sequence[str] = tuple(GAME_FACT.columns),
) -> DataFrame:
    """Build fact rows from raw box scores, excluding rows with a null ID or a missing or undated game."""
    column_exprs = _build_fact_columns()
    dated_games = games.filter("game_date_est IS NOT NULL")
    selected_exprs = {name: column_exprs[name] for name in columns}
    is_wide = selected_exprs.keys() == column_exprs.keys()
    return build_fact(
        details,
        dated_games,
        "game_id",
        BOX_SCORE_KEY,
        BOX_SCORE_RANK_COLUMNS,
        selected_exprs,
        is_wide,
    )


def get_rejected_box_scores(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return the raw rows that ``build_game_fact`` rejects, with a ``reason`` column."""
    dated_game_ids = (
        games.filter("game_date_est IS NOT NULL")
        .selectExpr("game_id AS dated_game_id")
        .distinct()
    )
    has_ids = expr(" AND ".join(f"{name} IS NOT NULL" for name in BOX_SCORE_KEY))
    rows_with_ids = details.filter(has_ids)
    join_condition = expr("game_id = dated_game_id")
    unmatched_game_ids = (
        rows_with_ids.select("game_id")
        .distinct()
        .join(dated_game_ids, join_condition, "left_anti")
    )
    candidates = Sieve.of_keys(rows_with_ids, unmatched_game_ids, ["game_id"]).suspects(
        rows_with_ids
    )
    rejected_rows = lookup_join(
        candidates, dated_game_ids, join_condition, "left_anti"
    ).union(details.filter(~has_ids))
    return rejected_rows.withColumn(
        "reason", when(has_ids, NO_DATED_GAME).otherwise("null_id")
    )


def get_game_fact(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    """Read the fact table from the warehouse if ``target_dir`` is given; otherwise build it from the sources."""
    if target_dir:
        return Warehouse(spark, target_dir)[GAME_FACT].require()
    return build_game_fact(
        load_table(spark, source_dir, "game_details"),
        load_table(spark, source_dir, "games"),
    )


def get_game_points(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    """Return the fact table with points as its only measure.

    Deduplication ranks by points first, so building it reads only four raw box-score columns.
    """
    if target_dir:
        return get_game_fact(spark, source_dir, target_dir).select(*POINTS_COLUMNS)
    details = load_table(spark, source_dir, "game_details").select(
        *BOX_SCORE_KEY, *BOX_SCORE_RANK_COLUMNS
    )
    return build_game_fact(
        details, load_table(spark, source_dir, "games"), POINTS_COLUMNS
    )


def write_game_fact(warehouse: Warehouse, source_dir: str) -> None:
    """Overwrite the fact table and its quarantine table."""
    details, games = (
        load_amended_source(warehouse, source_dir, name)
        for name in ("game_details", "games")
    )
    fact = warehouse[GAME_FACT]
    quarantine = warehouse[GAME_FACT_QUARANTINE]
    run_concurrently(
        warehouse.spark,
        [
            lambda: fact.write(build_game_fact(details, games)),
            lambda: quarantine.write(get_rejected_box_scores(details, games)),
        ],
    )


def report_repeated_keys(warehouse: Warehouse) -> None:
    """Write a report of duplicate (date, team, player) keys in the fact table."""
    warehouse[GAME_FACT_DUPLICATES].write(
        find_duplicate_keys(warehouse[GAME_FACT].read(), DAILY_KEY)
    )


def write_game_lines(table: Table, details: DataFrame) -> None:
    """Overwrite ``table`` with the deduplicated box scores."""
    table.write(
        dedupe_rows(details, BOX_SCORE_KEY, BOX_SCORE_RANK_COLUMNS).withColumn(
            "change_type", lit("kept")
        )
    )


def game_fact_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the deduplicated player-game fact table from raw box scores and games.

    Rejected rows are quarantined, and duplicate daily keys are written to a report table.
    """
    warehouse = Warehouse(spark, target_dir)
    write_game_fact(warehouse, source_dir)
    report_repeated_keys(warehouse)
    return warehouse[GAME_FACT].read().selectExpr(*ANALYST_COLUMNS)


def game_details_dedupe(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate box scores to one intact row per game, team and player, and verify key uniqueness."""
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[GAME_LINES]
    write_game_lines(table, load_amended_source(warehouse, source_dir, "game_details"))
    audit(table)
    return table.read().drop("change_type")


def game_fact_with_teams(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Enrich the game fact table with team attributes. Rows with no matching team are dropped."""
    fact = get_game_fact(spark, source_dir, target_dir).selectExpr(*ANALYST_COLUMNS)
    return enrich_fact(
        fact, load_table(spark, source_dir, "teams"), "dim_team_id", "team_id"
    )
