"""DuckDB reference queries over the raw tables. Tests compare their results with the event log jobs' output."""

WEB_EVENTS_FACT_LOAD = """
SELECT *, (SELECT min(browser_type) FROM devices d WHERE d.device_id = hits.device_id) AS browser_type
FROM (SELECT user_id, device_id, host, event_time, url, event_time::DATE AS event_date,
             min(received_at) AS first_received_at, count(*) AS copies
      FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL) hits"""

USER_SESSIONS = """
WITH hits AS (SELECT DISTINCT user_id, device_id, host, event_time, url FROM web_events WHERE user_id IS NOT NULL
    AND event_time IS NOT NULL),
gaps AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS gap
    FROM hits),
sessions AS (
    SELECT *, max(event_time) FILTER (gap IS NULL OR gap > 1800000000)
              OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
    FROM gaps)
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS hits, count(DISTINCT host) AS hosts,
       min(url) FILTER (event_time = session_start) AS entry_url
FROM sessions GROUP BY user_id, session_start"""

LATE_ARRIVAL_PROFILE = """
WITH arrivals AS (
    SELECT user_id, event_time::DATE AS event_date, greatest(received_at::DATE - event_time::DATE, 0)::INT AS days_late
    FROM web_events WHERE event_time IS NOT NULL AND received_at IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY event_date, user_id ORDER BY days_late) AS turn,
                  cume_dist() OVER (PARTITION BY event_date ORDER BY days_late) AS share FROM arrivals)
SELECT event_date, days_late, count(*) AS hits, count(DISTINCT user_id) FILTER (turn = 1) AS new_users,
       max(share) AS share_arrived
FROM ranked GROUP BY event_date, days_late"""
