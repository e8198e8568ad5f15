"""Reference DuckDB SQL for the game jobs, run on the raw tables. Tests compare job output against these queries."""

from tallyhouse.plans.warehouse.delivery_sql import readable_rows_sql
from tallyhouse.sources.schemas import BOX_SCORE_STAT_COLUMNS, SOURCE_TABLES

_KEY = "game_id, team_id, player_id"
_HAS_KEY = "game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL"
_DEDUPE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["pts", *SOURCE_TABLES["game_details"]]
)
_IS_VALID_MINUTES = "regexp_full_match(min_text, '[0-9]+(:[0-9]+)?')"
_MINUTES = f"""CASE WHEN {_IS_VALID_MINUTES} THEN TRY_CAST(split_part(min_text, ':', 1) AS DOUBLE)
                                        + coalesce(TRY_CAST(split_part(min_text, ':', 2) AS DOUBLE), 0) / 60 END"""

_DEDUPED_BOX_SCORES = f"""(
    SELECT * FROM game_details JOIN games USING (game_id) WHERE {_HAS_KEY} AND game_date_est IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY}
        ORDER BY {_DEDUPE_ORDER}, game_date_est DESC, season DESC NULLS LAST, home_team_id DESC NULLS LAST) = 1)"""

_FACT_COLUMNS = f"""
    game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id, player_id AS dim_player_id,
    player_name AS dim_player_name, start_position AS dim_player_start_position,
    team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play, (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team, {_MINUTES} AS m_minutes,
    {", ".join(f"{stat} AS m_{stat}" for stat in BOX_SCORE_STAT_COLUMNS)}"""

_ORDER_BY_GAME = "ORDER BY game_date_est, game_id, team_id"

GAME_DETAILS_DEDUPE = f"""
SELECT * FROM game_details WHERE {_HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_DEDUPE_ORDER}) = 1"""

GAME_FACT_LOAD = f"SELECT {_FACT_COLUMNS} FROM {_DEDUPED_BOX_SCORES}"

GAME_FACT_WITH_GAME_IDS = f"SELECT game_id, {_FACT_COLUMNS} FROM {_DEDUPED_BOX_SCORES}"

GAME_FACT_WITH_TEAMS = f"""
WITH clubs AS (SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id
                   ORDER BY city DESC NULLS LAST, nickname DESC NULLS LAST, arena DESC NULLS LAST) = 1)
SELECT * FROM ({GAME_FACT_LOAD}) JOIN clubs ON team_id = dim_team_id"""

GAME_FACT_DUPLICATE_KEYS = f"""
SELECT game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id, count(*) AS cnt,
       list(game_id ORDER BY game_id) AS game_ids
FROM {_DEDUPED_BOX_SCORES} GROUP BY ALL HAVING cnt > 1"""

BOX_SCORE_CONSISTENCY_CHECK = f"""
WITH counts AS (
    SELECT {_KEY}, count(*) FILTER (pts != 2 * fgm::BIGINT + fg3m + ftm) AS points,
           count(*) FILTER (reb != oreb::BIGINT + dreb) AS rebounds,
           count(*) FILTER (fgm > fga OR fg3m > fg3a OR ftm > fta) AS made_over_attempted,
           count(*) FILTER ({" OR ".join(f"{stat} < 0" for stat in BOX_SCORE_STAT_COLUMNS[:-1])}) AS negative,
           count(*) FILTER (NOT {_IS_VALID_MINUTES}) AS minutes, IF(count(DISTINCT line) > 1, count(*), 0) AS conflicting_copies
    FROM game_details line WHERE {_HAS_KEY} GROUP BY {_KEY})
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE ({_KEY})) INTO NAME rule_name VALUE bad_rows) WHERE bad_rows > 0"""

GAME_DETAILS_CORRECTION_UPSERT = f"""
WITH kept AS ({GAME_DETAILS_DEDUPE}),
corrections AS (SELECT * EXCLUDE (line_id) FROM {readable_rows_sql("game_details")} WHERE {_HAS_KEY}
                QUALIFY line_id = max(line_id) OVER (PARTITION BY {_KEY}))
SELECT *, 'kept' AS change_type FROM kept ANTI JOIN corrections USING ({_KEY})
UNION ALL SELECT *, 'replaced' FROM corrections SEMI JOIN kept USING ({_KEY})
UNION ALL SELECT *, 'inserted' FROM corrections ANTI JOIN kept USING ({_KEY})"""

GAME_FACT_QUARANTINE_REPLAY = f"""
WITH waiting AS (
    SELECT {_KEY}, max(pts) AS m_pts FROM game_details d
    WHERE {_HAS_KEY} AND NOT EXISTS (FROM games g WHERE g.game_id = d.game_id AND game_date_est IS NOT NULL)
    GROUP BY ALL),
late AS (SELECT * FROM {readable_rows_sql("games")} WHERE game_date_est IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY game_id))
SELECT {_KEY}, IF(line_id IS NULL, 'waiting', 'released') AS status, game_date_est AS dim_game_date,
       season AS dim_season,
       team_id = home_team_id AS dim_is_playing_at_home, m_pts
FROM waiting LEFT JOIN late USING (game_id)"""

PLAYER_NOT_WITH_TEAM_RATE = f"""
SELECT player_id, max(player_name) AS player_name, count(*) AS games_listed,
       count(*) FILTER (comment_text LIKE '%NWT%') AS not_with_team,
       100 * not_with_team / games_listed AS not_with_team_pct
FROM {_DEDUPED_BOX_SCORES} GROUP BY player_id"""

PLAYER_SEASON_TOTALS = f"""
SELECT player_id, season, count(*) AS games_listed, count(pts) AS games_played,
       count(pts) FILTER (team_id = home_team_id) AS home_games,
       coalesce(sum({_MINUTES}), 0) AS total_minutes, coalesce(sum(pts), 0)::BIGINT AS total_pts,
       coalesce(sum(reb), 0)::BIGINT AS total_reb, coalesce(sum(ast), 0)::BIGINT AS total_ast,
       total_pts / nullif(games_played, 0) AS pts_per_game,
       CASE WHEN sum(fga + 0 * fgm) > 0 THEN 100 * sum(fgm + 0 * fga) / sum(fga + 0 * fgm) END AS fg_pct
FROM {_DEDUPED_BOX_SCORES} WHERE season IS NOT NULL GROUP BY player_id, season"""

PLAYERS_CUMULATED = f"""
SELECT player_id, list(struct_pack(season, games_played, pts := total_pts, reb := total_reb,
    ast := total_ast) ORDER BY season) AS seasons,
       2022 AS current_season, max(season) = 2022 AS is_active, 2022 - max(season) AS seasons_idle
FROM ({PLAYER_SEASON_TOTALS}) WHERE season <= 2022 GROUP BY player_id"""

PLAYER_ROLLING_FORM = f"""
SELECT player_id, game_id, team_id, game_date_est AS game_date, pts,
       avg(pts) OVER (w ROWS 9 PRECEDING) AS avg_pts_last_10,
       (sum(pts) OVER w)::BIGINT AS career_pts, (game_date_est - lag(game_date_est) OVER w)::INT AS rest_days
FROM {_DEDUPED_BOX_SCORES} WHERE pts IS NOT NULL WINDOW w AS (PARTITION BY player_id {_ORDER_BY_GAME})"""

PLAYER_SCORING_STREAKS = f"""
WITH lines AS (SELECT *, count(*) FILTER (pts IS NULL OR pts < 10) OVER (PARTITION BY player_id {_ORDER_BY_GAME}) AS misses
    FROM {_DEDUPED_BOX_SCORES}),
streaks AS (
    SELECT player_id, count(*) AS length, min(game_date_est) AS start_date, max(game_date_est) AS end_date,
           count(*) OVER (PARTITION BY player_id) AS number
    FROM lines WHERE pts >= 10 GROUP BY player_id, misses
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY length DESC, misses) = 1)
SELECT player_id, coalesce(number, 0) AS streaks, coalesce(length, 0) AS longest_streak, start_date, end_date
FROM (SELECT DISTINCT player_id FROM lines) LEFT JOIN streaks USING (player_id)"""

PLAYER_TEAM_HISTORY = f"""
WITH moves AS (SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id {_ORDER_BY_GAME}) AS moved
    FROM {_DEDUPED_BOX_SCORES}),
stints AS (SELECT *, (count(*) FILTER (moved) OVER (PARTITION BY player_id {_ORDER_BY_GAME}))::INT AS stint FROM moves)
SELECT player_id, stint, team_id, min(game_date_est) AS start_date, max(game_date_est) AS end_date,
       count(*) AS games_listed,
       stint = max(stint) OVER (PARTITION BY player_id) AS is_current
FROM stints GROUP BY player_id, stint, team_id"""

GAME_POINTS_ROLLUP = f"""
SELECT CASE grouping(player_id, team_id, season) WHEN 1 THEN 'player_team' WHEN 2 THEN 'player_season'
                                                 WHEN 4 THEN 'team_season' ELSE 'total' END AS grain,
       player_id, team_id, season, count(*) AS fact_lines, count(DISTINCT game_id) AS games,
       coalesce(sum(pts), 0)::BIGINT AS total_pts
FROM {_DEDUPED_BOX_SCORES} GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id, season), ())
HAVING count(*) > 0"""

TEAM_SEASON_STANDINGS = f"""
WITH scores AS (
    SELECT game_id, season, team_id, home_team_id, coalesce(sum(pts), 0) AS score FROM {_DEDUPED_BOX_SCORES} WHERE season IS NOT NULL
    GROUP BY game_id, season, team_id, home_team_id QUALIFY count(*) OVER (PARTITION BY game_id) = 2),
records AS (
    SELECT a.season, a.team_id, count(*) FILTER (a.score > b.score) AS wins,
           count(*) FILTER (a.score < b.score) AS losses,
           count(*) FILTER (a.score = b.score) AS draws,
           count(*) FILTER (a.score > b.score AND a.team_id = a.home_team_id) AS home_wins,
           sum(a.score)::BIGINT AS points_for, sum(b.score)::BIGINT AS points_against
    FROM scores a JOIN scores b ON a.game_id = b.game_id AND a.team_id != b.team_id GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY season ORDER BY wins DESC, points_for - points_against DESC,
    team_id))::INT AS place FROM records"""
