"""Adjusted plus-minus: each player's effect on the score margin, controlling for teammates and opponents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ridge import fit_sparse_ridge
from tallyhouse.plans.games.fact import get_game_points
from tallyhouse.plans.games.teams import get_two_team_games
from tallyhouse.session import materialize


def player_impact_ratings(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    penalty: float = 20.0,
) -> DataFrame:
    """Estimate each player's effect on the score margin by ridge regression over all games.

    A game's margin is modelled as home advantage plus the home players' impacts minus the away
    players' impacts. The L2 penalty shrinks estimates for players with few games towards zero.
    """
    appearances = get_game_points(spark, source_dir, target_dir).filter(
        "m_pts IS NOT NULL"
    )
    margins = (
        get_two_team_games(appearances)
        .filter("one.at_home OR two.at_home")
        .selectExpr(
            "game_id",
            "double(IF(one.at_home, one.score - two.score, two.score - one.score)) AS label",
        )
    )
    design_matrix = materialize(
        lookup_join(appearances, margins, "game_id")
        .groupBy(
            col("game_id").alias("example"), col("dim_player_id").alias("term"), "label"
        )
        .agg(
            expr("sum(IF(dim_is_playing_at_home, 1D, -1D)) AS value"),
            count("*").alias("lines"),
        )
    )
    games_played = design_matrix.groupBy("term").agg(F.sum("lines"))
    return games_played.join(
        fit_sparse_ridge(design_matrix.drop("lines"), penalty), "term"
    ).toDF("player_id", "games_played", "impact", "home_edge")
