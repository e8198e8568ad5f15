"""Player jobs built on the game fact: season totals, rolling form, streaks, team history and a cumulative dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, struct, when

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.dimensions import (
    Dimension,
    cumulate_dimension,
    dimension_as_of,
)
from tallyhouse.operators.facts import flag_rate
from tallyhouse.operators.sequences import add_rolling_metrics, find_consecutive_runs
from tallyhouse.periods import LATEST_SEASON
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.games.fact import build_game_fact, get_game_fact, get_game_points
from tallyhouse.plans.model import GAME_FACT, PLAYERS
from tallyhouse.sources.tables import Warehouse

PLAYER_DIMENSION = Dimension(key="player_id", period="current_season", items="seasons")

# Sort order for a player's games on the same date.
_TIE_BREAKERS = ("game_id", "team_id")


def _get_player_appearances(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    return get_game_points(spark, source_dir, target_dir).selectExpr(
        "dim_player_id AS player_id",
        "game_id",
        "dim_team_id AS team_id",
        "dim_game_date AS game_date",
        "m_pts AS pts",
    )


def _add_seasons_idle(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "seasons_idle", expr("current_season - element_at(seasons, -1).season")
    )


def build_player_changes(fact: DataFrame) -> DataFrame:
    """Build the player dimension's changes: one entry of season totals per player and season."""
    season_stats = struct(
        col("current_season").alias("season"),
        count("m_pts").alias("games_played"),
        *[total(f"m_{stat}").alias(stat) for stat in ("pts", "reb", "ast")],
    )
    player_games = fact.withColumnsRenamed(
        {"dim_player_id": "player_id", "dim_season": "current_season"}
    )
    return player_games.groupBy("player_id", "current_season").agg(
        array(season_stats).alias("seasons")
    )


def _get_season_changes(
    warehouse: Warehouse, source_dir: str, season_filter: Column
) -> DataFrame:
    """Return the changes for seasons matching a predicate on ``dim_season``. Rows are filtered before aggregation."""
    if warehouse[GAME_FACT].exists:
        return build_player_changes(warehouse[GAME_FACT].read().filter(season_filter))
    details, games = (
        load_amended_source(warehouse, source_dir, name)
        for name in ("game_details", "games")
    )
    game_ids = (
        games.withColumnRenamed("season", "dim_season")
        .filter(season_filter)
        .select("game_id")
    )
    return build_player_changes(
        build_game_fact(details.join(game_ids, "game_id", "left_semi"), games).filter(
            season_filter
        )
    )


def players_cumulated(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Load one season of the cumulative player dimension from the previous snapshot and this season's fact rows.

    A new table is first seeded with the previous season's snapshot. Uses the stored fact table if it exists.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[PLAYERS]
    if not table.exists:
        prior_changes = _get_season_changes(
            warehouse, source_dir, col("dim_season") < season
        )
        table.write_snapshot(
            _add_seasons_idle(
                dimension_as_of(prior_changes, PLAYER_DIMENSION, season - 1)
            ),
            season - 1,
        )
    changes = _get_season_changes(warehouse, source_dir, col("dim_season") == season)
    table.advance(
        season - 1,
        season,
        lambda previous: _add_seasons_idle(
            cumulate_dimension(previous, changes, PLAYER_DIMENSION, season)
        ),
    )
    return table.snapshot(season)


def player_not_with_team_rate(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of games in which each player was listed as not with the team."""
    rates = flag_rate(
        get_game_fact(spark, source_dir, target_dir),
        ["dim_player_id"],
        "dim_not_with_team",
        F.max("dim_player_name"),
    )
    return rates.toDF(
        "player_id", "player_name", "games_listed", "not_with_team", "not_with_team_pct"
    )


def player_season_totals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Aggregate each player's season across all teams: games, minutes, points, rebounds, assists and shooting."""
    field_goals_made = expr("sum(m_fgm) FILTER (WHERE m_fga IS NOT NULL)")
    field_goals_attempted = expr("sum(m_fga) FILTER (WHERE m_fgm IS NOT NULL)")
    return (
        get_game_fact(spark, source_dir, target_dir)
        .filter("dim_season IS NOT NULL")
        .groupBy(
            col("dim_player_id").alias("player_id"), col("dim_season").alias("season")
        )
        .agg(
            count("*").alias("games_listed"),
            count("m_pts").alias("games_played"),
            expr("count_if(dim_is_playing_at_home AND m_pts IS NOT NULL)").alias(
                "home_games"
            ),
            *[
                total(f"m_{measure}").alias(f"total_{measure}")
                for measure in ("minutes", "pts", "reb", "ast")
            ],
            avg("m_pts").alias("pts_per_game"),
            when(
                field_goals_attempted > 0,
                field_goals_made * 100.0 / field_goals_attempted,
            ).alias("fg_pct"),
        )
    )


def player_rolling_form(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute the ten-game moving average of points, cumulative career points and rest days per player and game."""
    appearances = _get_player_appearances(spark, source_dir, target_dir).filter(
        "pts IS NOT NULL"
    )
    return add_rolling_metrics(
        appearances, "player_id", "game_date", _TIE_BREAKERS, "pts", span=10
    ).selectExpr(
        *appearances.columns,
        "moving_mean AS avg_pts_last_10",
        "running_total AS career_pts",
        "days_since_previous AS rest_days",
    )


def player_scoring_streaks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    points: int = 10,
) -> DataFrame:
    """Find each player's longest streak of consecutive games scoring at least ``points``. Ties go to the earliest."""
    games = _get_player_appearances(spark, source_dir, target_dir).withColumn(
        "scored", (col("pts") >= points).eqNullSafe(True)
    )
    longest_streak = expr(
        "min(struct(-length, run, length, start_date, end_date)) FILTER (WHERE scored)"
    )
    return (
        find_consecutive_runs(games, "player_id", "game_date", _TIE_BREAKERS, "scored")
        .groupBy("player_id")
        .agg(count_if("scored").alias("streaks"), longest_streak.alias("longest"))
        .selectExpr(
            "player_id",
            "streaks",
            "coalesce(longest.length, 0) AS longest_streak",
            "longest.start_date",
            "longest.end_date",
        )
    )


def player_team_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each player's team. The team sequence A, B, A produces three stints."""
    stints = find_consecutive_runs(
        _get_player_appearances(spark, source_dir, target_dir),
        "player_id",
        "game_date",
        _TIE_BREAKERS,
        "team_id",
    )
    return stints.selectExpr(
        "player_id",
        "int(run) AS stint",
        "team_id",
        "start_date",
        "end_date",
        "length AS games_listed",
        "is_last AS is_current",
    )
