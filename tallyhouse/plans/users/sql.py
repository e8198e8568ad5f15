"""DuckDB reference queries over the raw tables. Tests compare their results with the output of the user jobs."""

_RECEIVED_ON_TIME = "received_at < TIMESTAMP '2023-02-01'"


def _days(start: str, end: str, alias: str) -> str:
    return f"(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS {alias})"


def _user_days_sql(condition: str = "true") -> str:
    return f"""(
    SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND {condition})"""


def _snapshots_sql(start: str, end: str, condition: str = "true") -> str:
    return f"""(
    SELECT user_id, list(day ORDER BY day) AS dates_active, user_current_date
    FROM {_user_days_sql(condition)} JOIN {_days(start, end, "user_current_date")} ON day <= user_current_date
    GROUP BY user_id, user_current_date)"""


_BROWSER_HITS = """(
    SELECT *, event_time::DATE AS day FROM web_events JOIN devices USING (device_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND browser_type IS NOT NULL)"""


def _browser_dates_sql(condition: str = "true") -> str:
    return f"""(
    SELECT user_id, browser_type, list(DISTINCT day ORDER BY day) AS dates_active
    FROM {_BROWSER_HITS} WHERE {condition} GROUP BY ALL)"""


def _map_entries_sql(condition: str) -> str:
    return f"""(SELECT user_id, list(struct_pack(browser_type, dates := dates_active) ORDER BY browser_type) AS entries
                FROM {_browser_dates_sql(condition)} GROUP BY user_id)"""


_REPORT_DAYS = _days("2022-12-19", "2023-02-12", "snapshot_date")
_JANUARY_ACTIVE_DAYS = "[day(d) FOR d IN dates_active IF d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31']"
_JANUARY_BITS = (
    f"coalesce(list_sum([1::BIGINT << n FOR n IN {_JANUARY_ACTIVE_DAYS}]), 0)::BIGINT"
)

USERS_CUMULATED_DAILY_LOAD = (
    f"SELECT * FROM {_snapshots_sql('2023-01-31', '2023-01-31')}"
)

USERS_CUMULATED_BACKFILL = f"SELECT * FROM {_snapshots_sql('2022-12-19', '2023-02-12')}"

USERS_CUMULATED_LATE_RESTATEMENT = f"""
SELECT user_id, user_current_date, n.dates_active, IF(o.dates_active IS NULL, 'inserted', 'updated') AS change_type,
       (len(n.dates_active) - coalesce(len(o.dates_active), 0))::INT AS dates_added
FROM {_snapshots_sql("2023-01-01", "2023-01-31")} n LEFT JOIN {_snapshots_sql("2023-01-01", "2023-01-31", _RECEIVED_ON_TIME)} o
    USING (user_id, user_current_date)
WHERE n.dates_active IS DISTINCT FROM o.dates_active"""

USER_SNAPSHOT_LOOKUP = f"{USERS_CUMULATED_DAILY_LOAD} WHERE user_id IN (SELECT user_id FROM device_activity_import)"

USER_ACTIVITY_STREAKS = f"""
WITH days AS (SELECT *, day - (row_number() OVER w)::INT AS island, day - lag(day) OVER w - 1 AS gap
              FROM {_user_days_sql()} WHERE day <= DATE '2023-02-12' WINDOW w AS (PARTITION BY user_id ORDER BY day)),
streaks AS (SELECT user_id, count(*) AS length, min(day) AS first_day, max(day) AS final_day, max(gap) AS gap FROM days
    GROUP BY user_id, island)
SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streaks, max(length)::INT AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       max(IF(final_day = DATE '2023-02-12', length, 0))::INT AS current_streak,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM streaks GROUP BY user_id"""

USER_ACTIVITY_FLAGS = f"""
SELECT user_id, dates_active, {_JANUARY_BITS} AS activity_bits, lpad(bin(activity_bits), 32, '0') AS bit_string,
       dates_active[-1] >= DATE '2023-01-01' AS dim_monthly_active,
       dates_active[-1] >= DATE '2023-01-25' AS dim_weekly_active,
       dates_active[-1] = DATE '2023-01-31' AS dim_daily_active
FROM ({USERS_CUMULATED_DAILY_LOAD})"""

USER_DAY_SPINE = f"""
SELECT user_id, calendar_date, list_contains(dates_active, calendar_date) AS is_active,
       IF(is_active, 1::BIGINT << day(calendar_date), 0) AS bit_value
FROM (SELECT *, DATE '2023-01-01' + unnest(range(31))::INT AS calendar_date FROM ({USERS_CUMULATED_DAILY_LOAD}))"""

ACTIVE_DAYS_HISTOGRAM = f"""
WITH users AS (
    SELECT count(*) FILTER (day >= DATE '2023-01-01') AS days,
           count(*) FILTER (day >= DATE '2023-01-01' AND isodow(day) < 6) AS workdays,
           max(day) >= DATE '2023-01-25' AS weekly
    FROM {_user_days_sql()} WHERE day <= DATE '2023-01-31' GROUP BY user_id)
SELECT n::INT AS active_days, count(*) FILTER (days = n) AS users,
       count(*) FILTER (days = n AND n > 0 AND workdays = 0) AS weekend_only_users,
       count(*) FILTER (days = n AND weekly) AS weekly_active_users, count(days) AS users_at_least
FROM range(32) t(n) LEFT JOIN users ON days >= n GROUP BY n"""

USER_BITMAP_DAILY_ROLL = f"""
SELECT user_id, sum(1::BIGINT << (31 - (DATE '2023-02-12' - day)))::BIGINT AS activity_bits,
       count(*)::INT AS active_days,
       DATE '2023-02-12' AS as_of_date
FROM {_user_days_sql()} WHERE day BETWEEN DATE '2023-01-13' AND DATE '2023-02-12' GROUP BY user_id"""

ACTIVE_USER_COUNTS = f"""
SELECT snapshot_date, count(DISTINCT user_id) FILTER (day = snapshot_date) AS daily_active,
       count(DISTINCT user_id) FILTER (day > snapshot_date - 7) AS weekly_active,
       count(DISTINCT user_id) AS monthly_active,
       daily_active / nullif(monthly_active, 0) AS stickiness
FROM {_REPORT_DAYS} LEFT JOIN {_user_days_sql()} ON day BETWEEN snapshot_date - 30 AND snapshot_date
GROUP BY snapshot_date"""

USER_GROWTH_ACCOUNTING = f"""
WITH states AS (
    SELECT user_current_date AS snapshot_date, dates_active[1] = user_current_date AS is_new,
           list_contains(dates_active, user_current_date) AS today,
           list_contains(dates_active, user_current_date - 1) AS day_before
    FROM ({USERS_CUMULATED_BACKFILL}))
SELECT snapshot_date, count(*) FILTER (is_new) AS new_users, count(*) FILTER (today AND day_before) AS retained_users,
       count(*) FILTER (today AND NOT day_before AND NOT is_new) AS resurrected_users,
       count(*) FILTER (day_before AND NOT today) AS churned_users,
       count(*) FILTER (NOT day_before AND NOT today) AS stale_users
FROM {_REPORT_DAYS} LEFT JOIN states USING (snapshot_date) GROUP BY snapshot_date"""

COHORT_RETENTION = f"""
SELECT dates_active[1] AS cohort_date, (user_current_date - dates_active[1])::INT AS days_since,
       count(*) AS cohort_size,
       count(*) FILTER (list_contains(dates_active, user_current_date)) AS active_users,
       active_users / cohort_size AS retention
FROM ({USERS_CUMULATED_BACKFILL}) WHERE dates_active[1] >= DATE '2022-12-19' GROUP BY 1, 2"""

USER_DEVICES_UPSERT = f"SELECT * FROM {_browser_dates_sql()}"

USER_DEVICES_JSON_EXPORT = f"SELECT user_id, map_from_entries(entries) AS device_activity_datelist FROM {_map_entries_sql('true')}"

USER_DEVICES_LOOKUP = f"SELECT * FROM ({USER_DEVICES_JSON_EXPORT}) SEMI JOIN device_activity_import USING (user_id)"

USER_DEVICES_RECONCILE = f"""
WITH kept AS {_map_entries_sql(_RECEIVED_ON_TIME)}, recomputed AS {_map_entries_sql("day <= DATE '2023-01-31'")}
SELECT user_id, 'stored_only' AS side, entries FROM (FROM kept EXCEPT FROM recomputed)
UNION ALL SELECT user_id, 'recomputed_only', entries FROM (FROM recomputed EXCEPT FROM kept)"""

USER_DEVICES_DATELIST_INT = f"""
SELECT user_id, [list_contains(days, DATE '2023-01-01' + n::INT)::INT FOR n IN range(31)] AS datelist_int
FROM (SELECT user_id, list(DISTINCT day) AS days FROM {_BROWSER_HITS} GROUP BY user_id)"""

USER_BROWSER_BITMAPS = f"SELECT *, {_JANUARY_BITS} AS datelist_int, len({_JANUARY_ACTIVE_DAYS})::INT AS active_days FROM {_browser_dates_sql()}"

FIRST_EVENT_PER_BROWSER_DAY = f"""
SELECT browser_type, user_id, day AS event_date, event_time, device_id, host, url FROM {_BROWSER_HITS}
QUALIFY row_number() OVER (PARTITION BY browser_type, user_id, day ORDER BY event_time, device_id, host NULLS FIRST,
    url NULLS FIRST) = 1"""

BROWSER_OVERLAP = f"""
WITH lists AS (SELECT *, count(*) OVER (PARTITION BY browser_type) AS users FROM {_browser_dates_sql()})
SELECT a.browser_type AS browser_a, b.browser_type AS browser_b, count(*) AS shared_users,
       count(*) FILTER (list_has_any(a.dates_active, b.dates_active)) AS same_day_users,
       count(*) / (max(a.users) + max(b.users) - count(*)) AS jaccard
FROM lists a JOIN lists b ON a.user_id = b.user_id AND a.browser_type < b.browser_type GROUP BY 1, 2"""
