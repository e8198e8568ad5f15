"""Data quality checks for the raw box scores and the fact table's key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.parsing import is_playing_time
from tallyhouse.operators.quality import find_duplicate_keys
from tallyhouse.plans.games.fact import DAILY_KEY, BOX_SCORE_KEY, get_game_points
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.schemas import BOX_SCORE_STAT_COLUMNS


def _build_box_score_rules() -> dict[str, Column]:
    count_columns = [stat for stat in BOX_SCORE_STAT_COLUMNS if stat != "plus_minus"]
    return {
        "points": expr("pts != 2L * fgm + fg3m + ftm"),
        "rebounds": expr("reb != bigint(oreb) + dreb"),
        "made_over_attempted": expr("fgm > fga OR fg3m > fg3a OR ftm > fta"),
        "negative": least(*count_columns) < 0,
        "minutes": ~is_playing_time(col("min_text")),
    }


def box_score_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw box-score rows with inconsistent stats or conflicting duplicates.

    Returns one row per box-score key and violated rule, with the number of raw rows that violate it.
    """
    details = load_table(spark, source_dir, "game_details").dropna(subset=BOX_SCORE_KEY)
    non_key_values = struct(
        *[name for name in details.columns if name not in BOX_SCORE_KEY]
    )
    return (
        details.groupBy(*BOX_SCORE_KEY)
        .agg(
            *[
                count_if(is_violated).alias(name)
                for name, is_violated in _build_box_score_rules().items()
            ],
            when(F.min(non_key_values) != F.max(non_key_values), count("*")).alias(
                "conflicting_copies"
            ),
        )
        .unpivot(BOX_SCORE_KEY, None, "rule_name", "bad_rows")
        .filter("bad_rows > 0")
    )


def game_fact_duplicate_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Find duplicate (date, team, player) keys in the fact table and list their game IDs."""
    game_ids = sort_array(collect_list("game_id")).alias("game_ids")
    return find_duplicate_keys(
        get_game_points(spark, source_dir, target_dir), DAILY_KEY, game_ids
    )
