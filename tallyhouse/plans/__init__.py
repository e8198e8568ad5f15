"""Batch jobs and reports.

Each takes a SparkSession and the raw table directory, and returns a DataFrame. ``target_dir`` is the
warehouse location: loads write their tables there, and reports read from it. If it is omitted, loads
build a new warehouse in the shared directory and reports derive their inputs from the raw tables.
"""

from tallyhouse.plans.actors.dimension import (
    actor_year_tiers,
    actors_snapshot_backfill,
    actors_yearly_load,
)
from tallyhouse.plans.actors.forecast import actor_rating_forecast
from tallyhouse.plans.actors.history import (
    actor_streak_labels,
    actors_history_backfill,
    actors_history_increment,
)
from tallyhouse.plans.actors.imports import (
    actor_change_classes,
    actor_history_constraint_check,
    actor_history_interval_audit,
    actor_history_repair,
    imported_history_increment,
)
from tallyhouse.plans.actors.network import (
    costar_distance,
    costar_influence_rank,
    frequent_costars,
)
from tallyhouse.plans.actors.reports import (
    actor_career_summary,
    actor_films_unnest,
    actor_tier_transitions,
    film_cast_tiers_as_of,
    top_actors_per_year,
)
from tallyhouse.plans.actors.restatement import (
    actors_history_restatement,
    actors_snapshot_restatement,
)
from tallyhouse.plans.events.automation import (
    automated_traffic_detection,
    host_daily_human_metrics,
)
from tallyhouse.plans.events.fact import user_sessions, web_events_fact_load
from tallyhouse.plans.events.reports import approx_heavy_hitters, late_arrival_profile
from tallyhouse.plans.games.checks import (
    box_score_consistency_check,
    game_fact_duplicate_keys,
)
from tallyhouse.plans.games.corrections import (
    game_details_correction_upsert,
    game_fact_quarantine_replay,
)
from tallyhouse.plans.games.fact import (
    game_details_dedupe,
    game_fact_load,
    game_fact_with_teams,
)
from tallyhouse.plans.games.impact import player_impact_ratings
from tallyhouse.plans.games.players import (
    player_not_with_team_rate,
    player_rolling_form,
    player_scoring_streaks,
    player_season_totals,
    player_team_history,
    players_cumulated,
)
from tallyhouse.plans.games.teams import game_points_rollup, team_season_standings
from tallyhouse.plans.hosts.audiences import (
    approx_host_monthly_visitors,
    approx_visitor_hit_quantiles,
    similar_host_audiences,
)
from tallyhouse.plans.hosts.date_lists import (
    hosts_cumulated_backfill,
    hosts_cumulated_daily_load,
    snapshot_retention,
)
from tallyhouse.plans.hosts.forecast import host_traffic_forecast
from tallyhouse.plans.hosts.reduced import (
    host_activity_late_upsert,
    host_activity_reduced_backfill,
    host_activity_reduced_daily_load,
    host_daily_metrics,
)
from tallyhouse.plans.hosts.reports import (
    hit_array_length_check,
    host_first_days_hits,
    host_traffic_spikes,
    site_monthly_rollup,
)
from tallyhouse.plans.users.bitmaps import (
    active_days_histogram,
    user_activity_flags,
    user_bitmap_daily_roll,
    user_day_spine,
)
from tallyhouse.plans.users.date_lists import (
    user_activity_streaks,
    user_snapshot_lookup,
    users_cumulated_backfill,
    users_cumulated_daily_load,
    users_cumulated_late_restatement,
)
from tallyhouse.plans.users.devices import (
    browser_overlap,
    first_event_per_browser_day,
    user_browser_bitmaps,
    user_devices_datelist_int,
    user_devices_import_merge,
    user_devices_json_export,
    user_devices_lookup,
    user_devices_reconcile,
    user_devices_upsert,
)
from tallyhouse.plans.users.engagement import (
    active_user_counts,
    approx_rolling_active_users,
    cohort_retention,
    user_growth_accounting,
)
from tallyhouse.plans.users.identity import user_identity_clusters
from tallyhouse.plans.users.models import user_activity_segments, user_churn_model
from tallyhouse.plans.warehouse.build import warehouse_build
from tallyhouse.plans.warehouse.catch_up import (
    daily_loads_catch_up,
    warehouse_daily_run,
)
from tallyhouse.plans.warehouse.consistency import warehouse_consistency_check
from tallyhouse.plans.warehouse.deliveries import warehouse_apply_deliveries
from tallyhouse.plans.warehouse.erasure import warehouse_user_erasure
from tallyhouse.plans.warehouse.intake import (
    dump_events_typed_read,
    orphan_key_check,
    restore_source_dump,
    source_profile,
)

__all__ = [
    "active_days_histogram",
    "active_user_counts",
    "actor_career_summary",
    "actor_change_classes",
    "actor_films_unnest",
    "actor_history_constraint_check",
    "actor_history_interval_audit",
    "actor_history_repair",
    "actor_rating_forecast",
    "actor_streak_labels",
    "actor_tier_transitions",
    "actor_year_tiers",
    "actors_history_backfill",
    "actors_history_increment",
    "actors_history_restatement",
    "actors_snapshot_backfill",
    "actors_snapshot_restatement",
    "actors_yearly_load",
    "approx_heavy_hitters",
    "approx_host_monthly_visitors",
    "approx_rolling_active_users",
    "approx_visitor_hit_quantiles",
    "automated_traffic_detection",
    "box_score_consistency_check",
    "browser_overlap",
    "cohort_retention",
    "costar_distance",
    "costar_influence_rank",
    "daily_loads_catch_up",
    "dump_events_typed_read",
    "film_cast_tiers_as_of",
    "first_event_per_browser_day",
    "frequent_costars",
    "game_details_correction_upsert",
    "game_details_dedupe",
    "game_fact_duplicate_keys",
    "game_fact_load",
    "game_fact_quarantine_replay",
    "game_fact_with_teams",
    "game_points_rollup",
    "hit_array_length_check",
    "host_activity_late_upsert",
    "host_activity_reduced_backfill",
    "host_activity_reduced_daily_load",
    "host_daily_human_metrics",
    "host_daily_metrics",
    "host_first_days_hits",
    "host_traffic_forecast",
    "host_traffic_spikes",
    "hosts_cumulated_backfill",
    "hosts_cumulated_daily_load",
    "imported_history_increment",
    "late_arrival_profile",
    "orphan_key_check",
    "player_impact_ratings",
    "player_not_with_team_rate",
    "player_rolling_form",
    "player_scoring_streaks",
    "player_season_totals",
    "player_team_history",
    "players_cumulated",
    "restore_source_dump",
    "similar_host_audiences",
    "site_monthly_rollup",
    "snapshot_retention",
    "source_profile",
    "team_season_standings",
    "top_actors_per_year",
    "user_activity_flags",
    "user_activity_segments",
    "user_activity_streaks",
    "user_bitmap_daily_roll",
    "user_browser_bitmaps",
    "user_churn_model",
    "user_day_spine",
    "user_devices_datelist_int",
    "user_devices_import_merge",
    "user_devices_json_export",
    "user_devices_lookup",
    "user_devices_reconcile",
    "user_devices_upsert",
    "user_growth_accounting",
    "user_identity_clusters",
    "user_sessions",
    "user_snapshot_lookup",
    "users_cumulated_backfill",
    "users_cumulated_daily_load",
    "users_cumulated_late_restatement",
    "warehouse_apply_deliveries",
    "warehouse_build",
    "warehouse_consistency_check",
    "warehouse_daily_run",
    "warehouse_user_erasure",
    "web_events_fact_load",
]
