"""Test physical plan properties that affect scalability but are not visible in query results."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import plans
from tallyhouse.operators import ridge
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.overlaps import find_cooccurring_pairs
from tallyhouse.operators.sparse import laid_out
from tallyhouse.session import materialize, run_concurrently
from tests.support import assert_same_rows, get_physical_plan, settings
from tests.test_jobs_against_sql import UNSCALABLE_OPERATORS
from tests.test_loads import LOADS

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.alone
def test_lookup_join_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark,
):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = (
        spark.range(2000).groupBy((col("id") % 1000).alias("key")).agg(F.max("id"))
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        plain_join_df = facts_df.join(lookup_df, "key")
        skew_join_df = lookup_join(facts_df, lookup_df, "key")
        assert (
            plain_join_df.toArrow().num_rows
            == skew_join_df.toArrow().num_rows
            == 60_000
        )
    assert "skew=true" not in get_physical_plan(plain_join_df)
    assert "skew=true" in get_physical_plan(skew_join_df)


@pytest.mark.parametrize(("rows_per_salt", "is_salted"), [(4, True), (100, False)])
def test_join_is_salted_only_for_left_side_hot_keys(spark, rows_per_salt, is_salted):
    left_df = spark.range(60).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS one")
    right_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id % 70) AS key", "id AS other"
    )
    joined_df = salted_join(left_df, right_df, ["key"], "one", rows_per_salt)
    assert ("_salt" in get_physical_plan(joined_df)) == is_salted
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    ("job", "shuffles", "columns"),
    [
        (plans.user_activity_flags, 1, {"user_id", "event_time"}),
        (plans.user_day_spine, 1, {"user_id", "event_time"}),
        (plans.host_daily_metrics, 2, {"user_id", "host", "event_time"}),
        (plans.actor_year_tiers, 1, {"actorid", "film_year", "rating"}),
        (plans.actor_streak_labels, 2, {"actorid", "film_year", "rating"}),
    ],
)
def test_shuffle_count_and_column_pruning(spark, sample_dir, job, shuffles, columns):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert set(re.findall(r"(\w+):", plan.split("ReadSchema: ")[1])) == columns
    assert (
        "partial_" in plan.rsplit("Exchange ", 1)[1]
    ), "rows are aggregated before the first shuffle"


def test_year_filter_and_window_group_limit_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(plans.top_actors_per_year(spark, sample_dir))
    assert "GreaterThanOrEqual(film_year,1970)" in plan
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


@pytest.mark.alone
def test_load_plans_avoid_unscalable_operators(spark, odd_dir, written_plans):
    run_concurrently(spark, [partial(job, spark, odd_dir) for job, _ in LOADS])
    assert len(written_plans) > len(LOADS)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]


@pytest.mark.alone
def test_incremental_season_load_filters_games_before_aggregation(
    spark, odd_dir, written_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.players_cumulated(spark, odd_dir)
    aggregate_input_plan = written_plans[-1].split("partial_max(struct(pts")[1]
    assert (
        "LeftSemi" in aggregate_input_plan
        and "EqualTo(season,2022)" in aggregate_input_plan
    )


@pytest.mark.alone
def test_snapshot_backfill_partitions_by_actor_and_year(spark, odd_dir, written_plans):
    plans.actors_snapshot_backfill(spark, odd_dir)
    partition_keys = re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", written_plans[0])
    assert partition_keys == [("actorid", "current_year"), ("actorid", "film_year")]


def measure_max_output_rows(rows, operator: str, metric: str = "numOutputRows") -> int:
    """Execute the DataFrame and return the maximum of `metric` across plan nodes matching `operator`."""
    rows.toArrow()
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if operator in node.nodeName():
            max_rows = max(max_rows, node.metrics().apply(metric).value())
        children = [node.children().apply(n) for n in range(node.children().size())]
        stack += [node.plan()] if "QueryStage" in node.nodeName() else children
    return max_rows


def test_cooccurrence_join_emits_pairs_at_most_once_per_group_and_skips_largest_group(
    spark,
):
    recurring_members_df = (
        spark.range(30 * 40)
        .selectExpr("id % 30 AS member", "id DIV 30 AS group")
        .filter("member != group")
    )
    memberships_df = recurring_members_df.union(
        spark.range(5000).selectExpr("id", "-1")
    ).withColumn("period", lit(1))
    assert (
        0
        < measure_max_output_rows(find_cooccurring_pairs(memberships_df), "Join")
        <= 40 * (30 * 29 // 2)
    )


def test_sketches_are_exploded_only_within_rolling_window(spark, sample_dir):
    report_df = plans.approx_rolling_active_users(spark, sample_dir)
    assert 0 < measure_max_output_rows(report_df, "Generate") <= 32 * report_df.count()


def test_prepartitioned_matrix_product_shuffles_only_vectors(spark):
    entries_df = spark.range(20_000).selectExpr(
        "id % 200 AS a", "1L AS a_strips", "id DIV 200 AS b", "2L AS b_strips"
    )
    with laid_out(materialize(entries_df), "a", "b", entries_per_task=2001) as matrix:
        ones_df = spark.range(200).selectExpr("id AS a", "1L AS a_strips")
        product_df = (
            matrix.meet(matrix.meet(ones_df, "a").groupBy("b", "b_strips").count(), "b")
            .groupBy("a")
            .sum("count")
        )
        # The largest shuffle has one partial vector from each of ten tasks.
        assert (
            0
            < measure_max_output_rows(product_df, "Exchange", "shuffleRecordsWritten")
            <= 10 * 200
        )
        assert_same_rows(product_df, [(a, 20_000) for a in range(200)])


@pytest.mark.alone
def test_ridge_iteration_does_not_explode_matrix_entries(spark, monkeypatch):
    row_counts = []
    original_with_image = ridge._with_image

    def spy_with_image(matrix, state):
        if not row_counts:
            row_counts.extend(
                measure_max_output_rows(original_with_image(matrix, state), operator)
                for operator in ("Join", "Generate")
            )
        return original_with_image(matrix, state)

    monkeypatch.setattr(ridge, "_with_image", spy_with_image)
    entries_df = spark.range(20_000).selectExpr(
        "id % 200 AS example", "id DIV 200 AS term", "1D AS value", "3D AS label"
    )
    assert_same_rows(
        ridge.fit_sparse_ridge(entries_df, 20, 6000),
        [(term, 0.0, 3.0) for term in range(100)],
    )
    # Each of the two term blocks emits one partial sum per example.
    assert 0 < max(row_counts) <= 2 * 200
