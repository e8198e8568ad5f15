"""Reference DuckDB SQL for the host jobs, run on the raw tables. Tests compare job output against these queries."""


def _host_days_sql(condition: str = "true") -> str:
    return f"""(
    SELECT host AS host_name, event_time::DATE AS visit_date, count(*) AS hits,
           count(DISTINCT user_id) AS unique_visitors
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL AND {condition} GROUP BY ALL)"""


def _gap_filled_days_sql(through: str, condition: str = "true") -> str:
    return f"""(
    WITH days AS (SELECT * FROM {_host_days_sql(condition)} WHERE visit_date <= {through}),
    months AS (SELECT DISTINCT host_name, date_trunc('month', visit_date)::DATE AS month_start FROM days),
    grid AS (SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS visit_date FROM months)
    SELECT host_name, month_start, visit_date, coalesce(hits, 0) AS hits,
           coalesce(unique_visitors, 0) AS unique_visitors
    FROM grid LEFT JOIN days USING (host_name, visit_date) WHERE visit_date <= {through})"""


def host_months_sql(through: str, condition: str = "true") -> str:
    """Build SQL for the reduced table up to the date expression ``through``, from events matching ``condition``."""
    return f"""(
    SELECT host_name, month_start, list(hits::INT ORDER BY visit_date) AS hit_array,
           list(unique_visitors::INT ORDER BY visit_date) AS unique_visitors_array
    FROM {_gap_filled_days_sql(through, condition)} GROUP BY host_name, month_start)"""


def _snapshots_sql(dates_expr: str) -> str:
    return f"""
    SELECT host_name, list(visit_date ORDER BY visit_date) AS host_activity_datelist, check_current_date
    FROM {_host_days_sql()} JOIN (SELECT unnest({dates_expr})::DATE AS check_current_date) ON visit_date <= check_current_date
    GROUP BY host_name, check_current_date"""


_JANUARY_END = "DATE '2023-01-31'"
_LATEST_DAY = "DATE '2023-02-12'"

HOST_DAILY_METRICS = f"SELECT * FROM {_host_days_sql()}"

HOSTS_CUMULATED_DAILY_LOAD = _snapshots_sql(f"[{_JANUARY_END}]")

HOSTS_CUMULATED_BACKFILL = _snapshots_sql(
    f"[{_LATEST_DAY} - n::INT FOR n IN range(56)]"
)

SNAPSHOT_RETENTION = _snapshots_sql(
    f"[DATE '2022-12-31', {_JANUARY_END}] || [{_LATEST_DAY} - n::INT FOR n IN range(7)]"
)

HOST_ACTIVITY_REDUCED_DAILY_LOAD = "SELECT * FROM " + host_months_sql(
    "DATE '2023-01-10'", "event_time >= TIMESTAMP '2023-01-01'"
)

HOST_ACTIVITY_REDUCED_BACKFILL = f"SELECT * FROM {host_months_sql(_LATEST_DAY)}"

HOST_ACTIVITY_LATE_UPSERT = f"""
SELECT n.*, CASE WHEN o.hit_array IS NULL THEN 'inserted'
                 WHEN o.hit_array = n.hit_array AND o.unique_visitors_array = n.unique_visitors_array THEN 'unchanged'
                 ELSE 'updated' END AS change_type
FROM {host_months_sql(_JANUARY_END)} n
LEFT JOIN {host_months_sql(_JANUARY_END, "received_at < TIMESTAMP '2023-02-01'")} o USING (host_name, month_start)"""

HIT_ARRAY_LENGTH_CHECK = f"""
SELECT month_start, len(hit_array)::INT AS array_length, count(*) AS hosts,
       sum(list_sum(hit_array))::BIGINT AS total_hits
FROM {host_months_sql(_LATEST_DAY)} GROUP BY ALL"""

HOST_FIRST_DAYS_HITS = f"""
WITH slots AS (
    SELECT host_name, month_start, visit_date, sum(hits)::BIGINT AS hits FROM {_gap_filled_days_sql("DATE '2023-02-02'")}
    GROUP BY month_start, visit_date, ROLLUP (host_name))
SELECT host_name, month_start, list_resize(list(hits ORDER BY visit_date), 3) AS first_days_hits FROM slots
GROUP BY host_name, month_start"""

SITE_MONTHLY_ROLLUP = f"""
WITH named AS (
    SELECT *, regexp_replace(regexp_replace(lower(trim(host_name, ' ')), ':[0-9]+$', ''), '[.]$', '') AS cleaned
    FROM {_gap_filled_days_sql(_LATEST_DAY)}),
days AS (SELECT regexp_extract(cleaned, '([^.]*[.])?[^.]*$') AS site, month_start, visit_date, count(*) AS hosts,
    sum(hits)::BIGINT AS hits
         FROM named GROUP BY ALL)
SELECT site, month_start, max(hosts) AS hosts, list(hits ORDER BY visit_date) AS hit_array,
       sum(hits)::BIGINT AS total_hits,
       day(first(visit_date ORDER BY hits DESC, visit_date))::INT AS peak_day
FROM days GROUP BY site, month_start"""

HOST_TRAFFIC_SPIKES = f"""
WITH days AS {_host_days_sql()}
SELECT d.host_name, d.visit_date, d.hits, d.unique_visitors, coalesce(sum(e.hits), 0) / 7 AS baseline
FROM days d LEFT JOIN days e ON e.host_name = d.host_name AND e.visit_date BETWEEN d.visit_date - 7 AND d.visit_date - 1
WHERE d.visit_date BETWEEN DATE '2022-12-26' AND {_LATEST_DAY} AND d.hits >= 20
GROUP BY 1, 2, 3, 4 HAVING 7 * d.hits > 3 * coalesce(sum(e.hits), 0)"""

SIMILAR_HOST_AUDIENCES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS users
    FROM (SELECT DISTINCT host, user_id FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL)
    QUALIFY users >= 5)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.host < b.host
GROUP BY a.host, b.host, a.users, b.users HAVING jaccard >= 0.5"""
