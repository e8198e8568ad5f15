"""Tests comparing sketches with exact counts, and models with holdout data or an exact solution."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse import plans
from tallyhouse.operators.ridge import fit_sparse_ridge
from tallyhouse.plans.games.sql import GAME_FACT_WITH_GAME_IDS
from tallyhouse.plans.hosts.sql import HOST_DAILY_METRICS
from tallyhouse.plans.users.sql import USER_ACTIVITY_FLAGS, USER_DEVICES_UPSERT
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    create_df,
    hit,
    jan,
    to_sorted_rows,
    write_source_tables,
)

CUTOFF = date(2023, 2, 5)


def exact(source_dir, sql):
    return create_duckdb_connection(source_dir).sql(sql).fetchall()


def assert_counts_close(estimates, counts):
    errors = np.abs(np.subtract(estimates, counts))
    counts = np.array(counts)
    assert np.mean(errors <= np.maximum(0.05 * counts, 2)) >= 0.99
    assert np.all(errors <= np.maximum(0.15 * counts, 3))
    assert np.all(errors[counts == 0] == 0)


def test_monthly_visitors(spark, source_dir):
    sql = """SELECT host, date_trunc('month', event_time)::DATE, count(*), count(DISTINCT user_id) FROM web_events
             WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    expected = sorted(exact(source_dir, sql))
    result = to_sorted_rows(plans.approx_host_monthly_visitors(spark, source_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert_counts_close([row[3] for row in result], [row[3] for row in expected])


def test_rolling_active_users(spark, source_dir):
    date_lists_by_browser = dict(
        exact(
            source_dir,
            f"SELECT browser_type, list(dates_active) FROM ({USER_DEVICES_UPSERT}) GROUP BY ALL",
        )
    )
    result = to_sorted_rows(plans.approx_rolling_active_users(spark, source_dir))
    assert (
        len({row[:2] for row in result})
        == len(result)
        == 56 * len(date_lists_by_browser)
    )
    for column, window_days in ((2, 7), (3, 31)):
        counts = [
            sum(
                any(
                    0 <= (day - active_date).days < window_days for active_date in dates
                )
                for dates in date_lists_by_browser[browser]
            )
            for browser, day, *_ in result
        ]
        assert_counts_close([row[column] for row in result], counts)


def test_hit_quantiles(spark, source_dir):
    sql = """SELECT host, list(hits ORDER BY hits) FROM (
                 SELECT host, count(*) AS hits FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL
                 AND event_time IS NOT NULL GROUP BY host, user_id, event_time::DATE) GROUP BY host"""
    hits_by_host = dict(exact(source_dir, sql))
    result = to_sorted_rows(plans.approx_visitor_hit_quantiles(spark, source_dir))
    assert [row[:3] for row in result] == sorted(
        (host, len(hits), hits[-1]) for host, hits in hits_by_host.items()
    )
    for host, n, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in hits_by_host[host][
                    max(math.floor((quantile - 0.01) * n), 1)
                    - 1 : math.ceil((quantile + 0.01) * n)
                ]
            )


def test_heavy_hitters(spark, source_dir):
    sql = """SELECT host, url, count(*) AS hits, sum(count(*)) OVER () AS total FROM web_events
             WHERE host IS NOT NULL AND url IS NOT NULL GROUP BY host, url QUALIFY 1000 * hits >= total"""
    assert_same_rows(
        plans.approx_heavy_hitters(spark, source_dir), exact(source_dir, sql)
    )


def solve_exact_ridge(entries, penalty):
    design = entries.pivot_table(
        index="example", columns="term", values="value", aggfunc="sum", fill_value=0
    )
    matrix = np.column_stack([np.ones(len(design)), design])
    labels = entries.groupby("example").label.first().to_numpy(float)
    solution = np.linalg.solve(
        matrix.T @ matrix + np.diag([0] + [penalty] * design.shape[1]),
        matrix.T @ labels,
    )
    return dict(zip(design.columns, solution[1:])), solution[0]


def test_player_impact(spark, source_dir):
    sql = f"""SELECT game_id AS example, dim_player_id AS term, IF(dim_is_playing_at_home, 1, -1) AS value,
                     sum(value * m_pts) OVER game AS label
              FROM ({GAME_FACT_WITH_GAME_IDS}) WHERE m_pts IS NOT NULL WINDOW game AS (PARTITION BY game_id)
              QUALIFY count(DISTINCT dim_team_id) OVER game = 2 AND bool_or(dim_is_playing_at_home) OVER game"""
    entries = create_duckdb_connection(source_dir).sql(sql).df()
    impacts, home_edge = solve_exact_ridge(entries, 20)
    result = (
        plans.player_impact_ratings(spark, source_dir)
        .toArrow()
        .to_pandas()
        .set_index("player_id")
    )
    assert result.games_played.to_dict() == entries.term.value_counts().to_dict()
    assert result.impact.to_dict() == pytest.approx(impacts, abs=0.01)
    assert result.home_edge.unique() == pytest.approx([home_edge], abs=0.01)


@pytest.mark.parametrize("entries_per_task", [30, 10_000])
@pytest.mark.parametrize("noise", [0, 10])
def test_ridge_matches_exact_solution_with_and_without_feature_partitioning(
    spark, entries_per_task, noise
):
    rng = np.random.default_rng(1)
    labels = 3 + noise * rng.normal(size=40)
    rows = [
        (n, term, rng.choice([-1.0, 1.0]), labels[n])
        for n in range(40)
        for term in range(8)
        if term == 0 or rng.random() < 0.3
    ]
    entries = create_df(
        spark, "example int, term int, value double, label double", rows
    )
    coefficients, intercept = solve_exact_ridge(
        pd.DataFrame(rows, columns=entries.columns), 5
    )
    result = to_sorted_rows(fit_sparse_ridge(entries, 5, entries_per_task))
    assert {term: coefficient for term, coefficient, _ in result} == pytest.approx(
        coefficients, abs=0.01
    )
    assert result[0][2] == pytest.approx(intercept, abs=0.01)


def test_ridge_matches_exact_solution_with_extreme_outlier(spark):
    rng = np.random.default_rng(2)
    rows = [(0, term, 1.0, 1e7) for term in range(30)]
    for example in range(1, 60):
        label = rng.normal(scale=10)
        rows += [
            (example, int(term), rng.choice([-1.0, 1.0]), label)
            for term in rng.choice(40, 4, replace=False)
        ]
    entries = create_df(
        spark, "example int, term int, value double, label double", rows
    )
    coefficients, _ = solve_exact_ridge(pd.DataFrame(rows, columns=entries.columns), 20)
    assert dict(
        to_sorted_rows(fit_sparse_ridge(entries, 20).drop("intercept"))
    ) == pytest.approx(coefficients, abs=0.01)


def test_churn_model_meets_auc_threshold_without_target_leakage(
    spark, sample_dir, past_dir
):
    scores = plans.user_churn_model(spark, sample_dir)
    sql = """SELECT user_id, max(event_time::DATE) <= DATE '2023-02-05' FROM web_events WHERE user_id IS NOT NULL
             GROUP BY user_id HAVING min(event_time::DATE) <= DATE '2023-02-05'"""
    assert_same_rows(scores.select("user_id", "churned"), exact(sample_dir, sql))
    result = scores.toArrow().to_pandas()
    churned_scores, retained_scores = (
        result.churn_probability[result.churned == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert np.mean(np.sign(churned_scores[:, None] - retained_scores)) / 2 + 0.5 >= 0.85
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.1
    )
    assert_same_rows(
        plans.user_churn_model(spark, past_dir).drop("churned"), scores.drop("churned")
    )


def test_rating_forecast_beats_mean_baseline_without_target_leakage(
    spark, sample_dir, past_dir
):
    forecast = plans.actor_rating_forecast(spark, sample_dir)
    sql = """SELECT actorid, count(*) FILTER (film_year < 1989), avg(rating) FILTER (film_year = 1989) AS actual
             FROM actor_films GROUP BY actorid HAVING actual IS NOT NULL"""
    assert_same_rows(forecast.drop("predicted_rating"), exact(sample_dir, sql))
    result = forecast.toArrow().to_pandas()
    [(mean,)] = exact(
        sample_dir, "SELECT avg(rating) FROM actor_films WHERE film_year < 1989"
    )
    assert np.linalg.norm(
        result.predicted_rating - result.actual_rating
    ) <= 0.92 * np.linalg.norm(mean - result.actual_rating)
    assert_same_rows(
        plans.actor_rating_forecast(spark, past_dir).drop("actual_rating"),
        forecast.drop("actual_rating"),
    )


def test_traffic_forecast_beats_seasonal_naive_baseline_without_target_leakage(
    spark, sample_dir, past_dir
):
    forecast = plans.host_traffic_forecast(spark, sample_dir)
    hits = {
        (host, day): count
        for host, day, count, _ in exact(sample_dir, HOST_DAILY_METRICS)
    }
    result = to_sorted_rows(forecast)
    assert len(result) == 7 * len({host for host, day in hits if day <= CUTOFF})
    assert all(
        actual == hits.get((host, day), 0) and predicted >= 0
        for host, day, actual, predicted in result
    )
    naive_error = sum(
        abs(actual - hits.get((host, day - timedelta(days=7)), 0))
        for host, day, actual, _ in result
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in result)
        <= 0.9 * naive_error
    )
    assert_same_rows(
        plans.host_traffic_forecast(spark, past_dir).drop("actual_hits"),
        forecast.drop("actual_hits"),
    )


def test_rating_model_fits_small_training_sets(spark, tmp_path):
    films = [
        {"actorid": actor, "filmid": str(year), "film_year": year, "rating": rating}
        for actor, rating in (("high", 9.0), ("low", 2.0))
        for year in (1987, 1988, 1989)
    ]
    forecast = plans.actor_rating_forecast(
        spark, write_source_tables(tmp_path, actor_films=films)
    )
    high, low = (row[-1] for row in to_sorted_rows(forecast))
    assert high > low + 3
    single_actor_forecast = plans.actor_rating_forecast(
        spark, write_source_tables(tmp_path / "one", actor_films=films[1:3])
    )
    assert to_sorted_rows(single_actor_forecast) == [("high", 1, 9.0, 9.0)]


def test_traffic_model_uses_full_history(spark, tmp_path):
    days = [CUTOFF - timedelta(days=age) for age in range(21, 49)]
    source = write_source_tables(tmp_path, web_events=[hit(day) for day in days] * 5)
    for half_life_days, expected_hits in ((1000.0, 5), (5.0, 0)):
        forecast = plans.host_traffic_forecast(
            spark, source, half_life_days=half_life_days
        )
        assert [row[-1] for row in to_sorted_rows(forecast)] == pytest.approx(
            [expected_hits] * 7
        )


def test_segments_have_lower_inertia_than_active_day_buckets(spark, sample_dir):
    patterns = dict(
        exact(
            sample_dir,
            f"SELECT user_id, bit_string FROM ({USER_ACTIVITY_FLAGS}) WHERE dim_monthly_active",
        )
    )
    result = plans.user_activity_segments(spark, sample_dir).toArrow().to_pandas()
    vectors = pd.DataFrame([list(map(int, patterns[user])) for user in result.user_id])

    def compute_inertia(groups):
        return (
            ((vectors - vectors.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(result.user_id) == sorted(patterns)
    assert result.active_days.tolist() == vectors.sum(axis=1).tolist()
    assert set(result.segment) == {0, 1, 2, 3}
    assert result.groupby(result.user_id.map(patterns)).segment.nunique().max() == 1
    assert compute_inertia(result.segment) < compute_inertia(
        np.digitize(result.active_days, [3, 8, 16])
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (plans.user_churn_model, "churn_probability"),
        (plans.user_activity_segments, "segment"),
        (plans.actor_rating_forecast, "predicted_rating"),
        (plans.host_traffic_forecast, "predicted_hits"),
        (plans.automated_traffic_detection, "score"),
    ],
)
def test_models_return_finite_values_for_edge_case_and_single_row_inputs(
    spark, odd_dir, tmp_path, job, column
):
    film = {"actorid": "a", "filmid": "f", "film_year": 1989, "rating": 5.0}
    for source in (
        odd_dir,
        write_source_tables(tmp_path, web_events=[hit(jan(31))], actor_films=[film]),
    ):
        values = job(spark, source).toArrow()[column].to_pylist()
        assert values and all(math.isfinite(value) and value >= 0 for value in values)


def test_crawlers_are_flagged_and_excluded_from_human_metrics(spark, tmp_path):
    def build_crawler_hits(**visitor):
        return [
            hit(
                jan(2),
                host=f"h{n % 40}",
                event_time=datetime(2023, 1, 2, n % 24),
                **visitor,
            )
            for n in range(200)
        ]

    human_hits = [
        hit(jan(2), user_id=user, host="h0") for user in (1, 2) for _ in range(25)
    ]
    unidentified_hit = hit(jan(2), user_id=None, host="h0", device_id=None)
    source = write_source_tables(
        tmp_path,
        web_events=[
            *human_hits,
            unidentified_hit,
            *build_crawler_hits(user_id=9, device_id=9),
            *build_crawler_hits(user_id=None, device_id=2),
        ],
        devices=[{"device_id": 9, "browser_type": "SomeBot/1.0"}] * 2,
    )
    scores = plans.automated_traffic_detection(spark, source).select(
        "visitor_type", "visitor_id", "hits", "is_automated"
    )
    assert to_sorted_rows(scores) == [
        ("device", 2, 200, True),
        ("user", 1, 25, False),
        ("user", 2, 25, False),
        ("user", 9, 200, True),
    ]
    assert to_sorted_rows(plans.host_daily_human_metrics(spark, source)) == [
        ("h0", jan(2), 51, 2)
    ]
