"""Rollups and team standings built from the game fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    row_number,
    when,
)

from tallyhouse.functions.aggregates import total
from tallyhouse.plans.games.fact import get_game_points

# Grouping columns for each rollup grain.
GRAINS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team_season": ("team_id", "season"),
    "total": (),
}


def get_two_team_games(fact_df: DataFrame) -> DataFrame:
    """Return games with exactly two teams, with structs ``one`` and ``two`` holding team ID, score and home flag."""
    team_scores = fact_df.groupBy(
        "game_id", "dim_season", "dim_team_id", "dim_is_playing_at_home"
    ).agg(total("m_pts").alias("score"))
    team_struct = expr(
        "struct(dim_team_id AS team_id, score, dim_is_playing_at_home IS TRUE AS at_home)"
    )
    return (
        team_scores.groupBy("game_id", "dim_season")
        .agg(
            count("*").alias("teams"),
            F.min(team_struct).alias("one"),
            F.max(team_struct).alias("two"),
        )
        .filter("teams = 2")
        .drop("teams")
    )


def game_points_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Aggregate the game fact table with grouping sets: player/team, player/season, team/season and grand total."""
    dimensions = ("player_id", "team_id", "season")
    game_points = get_game_points(spark, source_dir, target_dir).withColumnsRenamed(
        {f"dim_{name}": name for name in dimensions}
    )

    def compute_grouping_id(group_cols: tuple[str, ...]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in group_cols
        )

    grain = coalesce(
        *[
            when(grouping_id() == compute_grouping_id(group_cols), name)
            for name, group_cols in GRAINS.items()
        ]
    )
    return (
        game_points.groupingSets(list(GRAINS.values()), *dimensions)
        .agg(
            grain.alias("grain"),
            count("*").alias("fact_lines"),
            count_distinct("game_id").alias("games"),
            total("m_pts").alias("total_pts"),
        )
        .select("grain", *dimensions, "fact_lines", "games", "total_pts")
    )


def team_season_standings(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Derive game results from player points and rank teams within each season."""
    results = get_two_team_games(
        get_game_points(spark, source_dir, target_dir).filter("dim_season IS NOT NULL")
    ).selectExpr(
        "dim_season AS season", "stack(2, one, two, two, one) AS (own, opponent)"
    )
    standings_window = Window.partitionBy("season").orderBy(
        desc("wins"), expr("points_against - points_for"), "team_id"
    )
    return (
        results.groupBy("season", col("own.team_id").alias("team_id"))
        .agg(
            expr("count_if(own.score > opponent.score) AS wins"),
            expr("count_if(own.score < opponent.score) AS losses"),
            expr("count_if(own.score = opponent.score) AS draws"),
            expr("count_if(own.score > opponent.score AND own.at_home) AS home_wins"),
            F.sum("own.score").alias("points_for"),
            F.sum("opponent.score").alias("points_against"),
        )
        .withColumn("place", row_number().over(standings_window))
    )
