"""Reference DuckDB queries over the raw tables. Tests compare their results with the streaming jobs' output."""

from tallyhouse.plans.games.sql import GAME_FACT_WITH_GAME_IDS
from tallyhouse.plans.hosts.sql import host_months_sql
from tallyhouse.plans.users.sql import USER_DEVICES_UPSERT

STREAM_USER_DEVICES = USER_DEVICES_UPSERT

STREAM_GAME_FACT = GAME_FACT_WITH_GAME_IDS

STREAM_HOST_ACTIVITY_REDUCED = "SELECT * FROM " + host_months_sql(
    "(SELECT max(event_time)::DATE FROM web_events WHERE host IS NOT NULL)"
)

STREAM_USER_DATE_LISTS = """
WITH days AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events WHERE user_id IS NOT NULL
    AND event_time IS NOT NULL)
SELECT user_id, list(day ORDER BY day) AS dates_active, as_of_date, bool_or(day = as_of_date) AS dim_daily_active,
       bool_or(day > as_of_date - 7) AS dim_weekly_active, bool_or(day > as_of_date - 31) AS dim_monthly_active
FROM (SELECT *, max(day) OVER () AS as_of_date FROM days) GROUP BY user_id, as_of_date"""

STREAM_EVENT_DEDUPE = """
SELECT DISTINCT user_id, device_id, host, event_time, url, event_time::DATE AS event_date FROM web_events
WHERE event_time IS NOT NULL"""

STREAM_HOST_DAILY_CLOSE = """
SELECT host AS host_name, event_time::DATE AS visit_date, count(*) FILTER (on_time) AS hits,
       count(*) FILTER (on_time AND user_id IS NULL) AS anonymous_hits,
       count(*) FILTER (on_time IS NOT TRUE) AS late_hits
FROM (SELECT *, received_at::DATE <= event_time::DATE + 1 AS on_time FROM web_events)
WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
