"""DuckDB reference queries over the raw tables. Tests compare their results with the warehouse-wide jobs' output."""

from tallyhouse.plans.actors.sql import ACTORS_HISTORY_BACKFILL, history_sql
from tallyhouse.plans.hosts.sql import host_months_sql
from tallyhouse.plans.warehouse.delivery_sql import (
    upserted_table_sql,
    appended_table_sql,
    line_outcomes_sql,
    readable_rows_sql,
)
from tallyhouse.sources.schemas import SOURCE_TABLES


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    timestamp_expr = (
        f"{column if data_type in ('date', 'timestamp_ntz') else 'NULL'}::TIMESTAMP"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, min({timestamp_expr}) AS earliest, max({timestamp_expr}) AS latest
           FROM {table}"""


def _orphan_keys_sql(
    child_table: str, key: str, parent_table: str, parent_key: str
) -> str:
    return f"""
    SELECT '{child_table}.{key}' AS child_column, {key}::VARCHAR AS orphan_key, count(*) AS child_rows FROM {child_table} c
    WHERE {key} IS NOT NULL AND NOT EXISTS (FROM {parent_table} p WHERE p.{parent_key} = c.{key}) GROUP BY {key}"""


_KNOWN_TABLES_LINES = " UNION ALL ".join(map(line_outcomes_sql, SOURCE_TABLES))

RESTORE_SOURCE_DUMP = f"""
SELECT line_id, target_table, status, bad_column FROM ({_KNOWN_TABLES_LINES})
UNION ALL
SELECT line_id, target_table, 'unknown_table', NULL FROM dump_lines
WHERE target_table IS NULL OR target_table NOT IN {tuple(SOURCE_TABLES)}"""

DUMP_EVENTS_TYPED_READ = f"SELECT * FROM {readable_rows_sql('web_events')}"

SOURCE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column, data_type)
    for table, columns in SOURCE_TABLES.items()
    for column, data_type in columns.items()
)

ORPHAN_KEY_CHECK = " UNION ALL ".join(
    [
        _orphan_keys_sql("game_details", "game_id", "games", "game_id"),
        _orphan_keys_sql("game_details", "team_id", "teams", "team_id"),
        _orphan_keys_sql("games", "home_team_id", "teams", "team_id"),
        _orphan_keys_sql("web_events", "device_id", "devices", "device_id"),
        _orphan_keys_sql("actor_history_import", "actorid", "actor_films", "actorid"),
    ]
)

WAREHOUSE_BUILD = f"""
WITH hits AS (SELECT * FROM web_events WHERE event_time::DATE <= DATE '2023-02-12')
SELECT 'actors' AS table_name, count(DISTINCT actorid) AS row_count FROM actor_films
WHERE film_year BETWEEN 1970 AND 1989
UNION ALL SELECT 'actors_history_scd', count(*) FROM ({ACTORS_HISTORY_BACKFILL})
UNION ALL SELECT 'fct_game_details', count(DISTINCT (game_id, team_id, player_id)) FROM game_details JOIN games
    USING (game_id)
          WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND game_date_est IS NOT NULL
UNION ALL SELECT 'users_cumulated', count(DISTINCT user_id) FROM hits
UNION ALL SELECT 'hosts_cumulated', count(DISTINCT host) FROM hits
UNION ALL SELECT 'user_devices_cumulated', count(DISTINCT user_id) FROM hits JOIN devices USING (device_id)
WHERE browser_type IS NOT NULL
UNION ALL SELECT 'host_activity_reduced', count(DISTINCT (host, date_trunc('month', event_time))) FROM hits
WHERE host IS NOT NULL"""

WAREHOUSE_CONSISTENCY_CHECK = """
WITH hits AS (SELECT *, event_time::DATE AS day FROM web_events WHERE event_time::DATE <= DATE '2023-02-12'),
user_days AS (
    SELECT count(browser_type) > 0 AS mapped FROM hits LEFT JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL GROUP BY user_id, day)
SELECT 'actors' AS left_table, 'actors_history_scd' AS right_table, count(DISTINCT actorid) AS in_both,
       0 AS left_only, 0::BIGINT AS right_only
FROM actor_films WHERE film_year BETWEEN 1970 AND 1989
UNION ALL
SELECT 'hosts_cumulated', 'host_activity_reduced', count(DISTINCT (host, day)), 0, 0 FROM hits WHERE host IS NOT NULL
UNION ALL
SELECT 'users_cumulated', 'user_devices_cumulated', count(*) FILTER (mapped), count(*) FILTER (NOT mapped), 0
FROM user_days"""

DAILY_LOADS_CATCH_UP = """
WITH days AS (SELECT DATE '2023-01-30' + i::INT AS load_date FROM range(4) t(i))
SELECT load_date, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, day)) FILTER (user_id IS NOT NULL) AS user_dates,
       count(DISTINCT host) AS hosts, count(DISTINCT (host, day)) FILTER (host IS NOT NULL) AS host_dates,
       count(host) FILTER (day = load_date) AS hits,
       count(DISTINCT (host, user_id)) FILTER (day = load_date AND host IS NOT NULL
           AND user_id IS NOT NULL) AS host_visitors
FROM days LEFT JOIN (SELECT *, event_time::DATE AS day FROM web_events) ON day <= load_date GROUP BY load_date"""

_RECEIVED_BY_CUTOFF = "(received_at::DATE > DATE '2023-02-02') IS NOT TRUE"

WAREHOUSE_DAILY_RUN = f"""
WITH hits AS (SELECT *, event_time::DATE AS day FROM web_events WHERE day <= DATE '2023-02-02' AND {_RECEIVED_BY_CUTOFF})
SELECT table_name, user_id, browser_type, host_name, month_start, dates_active, hit_array, unique_visitors_array FROM (
    SELECT 'users_cumulated' AS table_name, user_id, list(DISTINCT day ORDER BY day) AS dates_active
    FROM hits WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL BY NAME
    SELECT 'hosts_cumulated' AS table_name, host AS host_name, list(DISTINCT day ORDER BY day) AS dates_active
    FROM hits WHERE host IS NOT NULL GROUP BY host
    UNION ALL BY NAME
    SELECT 'user_devices_cumulated' AS table_name, user_id, browser_type,
           list(DISTINCT day ORDER BY day) AS dates_active
    FROM hits JOIN devices USING (device_id) WHERE user_id IS NOT NULL AND browser_type IS NOT NULL
    GROUP BY user_id, browser_type
    UNION ALL BY NAME
    SELECT 'host_activity_reduced' AS table_name, * FROM {host_months_sql("DATE '2023-02-02'", _RECEIVED_BY_CUTOFF)})"""

WAREHOUSE_APPLY_DELIVERIES = f"""
WITH all_films AS {upserted_table_sql("actor_films", "actorid, filmid")},
hits AS (SELECT *, event_time::DATE AS day FROM {appended_table_sql("web_events")} WHERE day <= DATE '2023-02-12'),
lines AS (
    SELECT player_id, max(pts) AS pts FROM {upserted_table_sql("game_details", "game_id, team_id, player_id")}
    JOIN {upserted_table_sql("games", "game_id", "game_date_est IS NOT NULL")} USING (game_id)
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND game_date_est IS NOT NULL
    GROUP BY game_id, team_id, player_id)
SELECT table_name, entity_key, row_count, coalesce(content, 0)::BIGINT AS content_total FROM (
    SELECT 'actors' AS table_name, actorid AS entity_key, 1 AS row_count, sum(votes) AS content FROM all_films
    WHERE film_year BETWEEN 1970 AND 1989 GROUP BY actorid
    UNION ALL
    SELECT 'actors_history_scd', actorid, count(*), sum(end_date - start_date + 1) FILTER (quality_class = 'star')
    FROM {history_sql(1989, "all_films")} GROUP BY actorid
    UNION ALL SELECT 'fct_game_details', player_id::VARCHAR, count(*), sum(pts) FROM lines GROUP BY player_id
    UNION ALL SELECT 'users_cumulated', user_id::VARCHAR, 1, count(DISTINCT day) FROM hits GROUP BY user_id
    UNION ALL SELECT 'hosts_cumulated', host, 1, count(DISTINCT day) FROM hits GROUP BY host
    UNION ALL
    SELECT 'user_devices_cumulated', user_id::VARCHAR, 1, count(DISTINCT (browser_type, day))
    FROM hits JOIN {appended_table_sql("devices")} USING (device_id) WHERE browser_type IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'host_activity_reduced', host, count(DISTINCT date_trunc('month', day)),
           count(*) + count(DISTINCT (user_id, day)) FILTER (user_id IS NOT NULL)
    FROM hits GROUP BY host)
WHERE entity_key IS NOT NULL"""


def _erasure_impact_sql(
    table: str, key: str, period_expr: str, value_expr: str, from_clause: str
) -> str:
    """Return SQL that reports an erasure's impact on a table whose rows store their hits' distinct ``value_expr`` values."""
    return f"""
    SELECT '{table}' AS table_name, period_date, count(*) FILTER (kept = 0) AS rows_deleted,
           count(*) FILTER (kept > 0) AS rows_left, count(*) FILTER (kept > 0 AND kept < held) AS rows_changed,
           sum(kept)::BIGINT AS total_left
    FROM (SELECT {period_expr} AS period_date, count(DISTINCT {value_expr}) AS held,
                 count(DISTINCT {value_expr}) FILTER (NOT erased) AS kept
          FROM {from_clause} WHERE {key} IS NOT NULL GROUP BY {key}, period_date)
    GROUP BY period_date"""


_ERASURE_IMPACT_QUERIES = (
    _erasure_impact_sql(
        "users_cumulated",
        "user_id",
        "snapshot",
        "day",
        "hits JOIN january ON day <= snapshot",
    ),
    _erasure_impact_sql(
        "hosts_cumulated",
        "host",
        "snapshot",
        "day",
        "hits JOIN january ON day <= snapshot",
    ),
    _erasure_impact_sql(
        "user_devices_cumulated",
        "user_id",
        "DATE '2023-01-31'",
        "(browser_type, day)",
        "browser_hits",
    ),
    _erasure_impact_sql(
        "host_activity_reduced", "host", "date_trunc('month', day)::DATE", "hit", "hits"
    ),
)

WAREHOUSE_USER_ERASURE = f"""
WITH hits AS (
    SELECT *, event_time::DATE AS day, row_number() OVER () AS hit,
           (user_id IN (SELECT user_id FROM device_activity_import)) IS TRUE AS erased
    FROM web_events WHERE day <= DATE '2023-01-31'),
browser_hits AS (FROM hits JOIN devices USING (device_id) WHERE browser_type IS NOT NULL),
january AS (SELECT DATE '2023-01-01' + i::INT AS snapshot FROM range(31) t(i))
{" UNION ALL ".join(_ERASURE_IMPACT_QUERIES)}"""
