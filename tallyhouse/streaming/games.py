"""Stream box-score rows into the game fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.sieve import Sieve
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.common import collect_distinct_periods
from tallyhouse.plans.games.fact import (
    ANALYST_COLUMNS,
    FACT_SOURCE_COLUMN_MAP,
    build_game_fact,
    get_rejected_box_scores,
)
from tallyhouse.plans.model import GAME_FACT, GAME_FACT_QUARANTINE
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    BATCH_BYTES,
    MicroBatch,
    check_not_batch_only,
    open_source_stream,
    start_stream,
)

# The ordering used to deduplicate raw rows, expressed as fact table columns.
_REVISION_RANK_COLUMNS = tuple(
    name
    for name in dict.fromkeys(["m_pts", *FACT_SOURCE_COLUMN_MAP])
    if name not in GAME_FACT.key
)


def stream_box_scores(
    details: DataFrame, games: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts box scores into the fact table, rewriting only files with updated rows.

    An incoming row replaces the existing one if it ranks higher, so the result matches a batch load. Only
    rows whose key may exist in both the table and the micro-batch are shuffled for ranking.
    """
    table = warehouse[GAME_FACT]
    quarantine = warehouse[GAME_FACT_QUARANTINE]
    check_not_batch_only(quarantine)
    key_columns = list(GAME_FACT.key)
    rank = struct(*_REVISION_RANK_COLUMNS)

    def upsert_batch(batch: MicroBatch) -> None:
        def upsert_fact_rows() -> None:
            if batch.is_new_to(table):
                incoming_df = materialize(build_game_fact(batch.rows, games))
                seasons = collect_distinct_periods(incoming_df, "dim_season")
                existing_df = table.read(seasons)
                overlap_filter = Sieve.of_shared(
                    incoming_df, existing_df, key_columns
                ).materialized()
                existing_ranks_df = overlap_filter.suspects(existing_df).select(
                    *key_columns, rank.alias("stored")
                )
                joined_df = overlap_filter.suspects(incoming_df).join(
                    existing_ranks_df, key_columns, "left"
                )
                upserts_df = materialize(
                    joined_df.filter(isnull("stored") | (rank > col("stored"))).drop(
                        "stored"
                    )
                )
                output_df = upserts_df.unionByName(overlap_filter.others(incoming_df))
                table.replace(
                    upserts_df.select(key_columns), output_df, seasons, batch.receipt
                )

        rejected_df = get_rejected_box_scores(batch.rows, games)
        run_concurrently(
            warehouse.spark,
            [upsert_fact_rows, lambda: batch.append_once(quarantine, rejected_df)],
        )

    return start_stream(details, warehouse, table.spec.name, upsert_batch, every)


def stream_game_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new box-score rows into the game fact table, resolving duplicates and revisions."""
    warehouse = Warehouse(spark, target_dir)
    details = open_source_stream(
        warehouse, GAME_FACT, source_dir, "game_details", inbox, batch_bytes
    )
    stream_box_scores(
        details, load_amended_source(warehouse, source_dir, "games"), warehouse
    ).awaitTermination()
    return warehouse[GAME_FACT].read().selectExpr("game_id", *ANALYST_COLUMNS)
