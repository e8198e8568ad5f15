"""DuckDB reference queries over the raw tables. Tests compare their results with the output of the actor jobs."""

from tallyhouse.plans.warehouse.delivery_sql import upserted_table_sql

_RATING_SUM_SQL = "sum(TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 18))) FILTER (isfinite(rating))"
_RATED_COUNT_SQL = "count(*) FILTER (isfinite(rating))"
_QUALITY_CLASS_SQL = f"""CASE WHEN {_RATING_SUM_SQL} > 8 * {_RATED_COUNT_SQL} THEN 'star' WHEN {_RATING_SUM_SQL} > 7 * {_RATED_COUNT_SQL} THEN 'good'
                 WHEN {_RATING_SUM_SQL} > 6 * {_RATED_COUNT_SQL} THEN 'average' WHEN {_RATED_COUNT_SQL} > 0 THEN 'bad' END"""


def _snapshots_sql(through: int, films_table: str = "actor_films") -> str:
    return f"""(
    WITH credits AS (SELECT * FROM {films_table} WHERE film_year BETWEEN 1970 AND {through}),
    years AS (SELECT actorid, film_year, max(actor) AS actor, {_QUALITY_CLASS_SQL} AS tier FROM credits GROUP BY ALL),
    grid AS (SELECT actorid, unnest(range(min(film_year), {through + 1}))::INT AS current_year FROM years
        GROUP BY actorid)
    SELECT actorid,
           (SELECT arg_max(actor, film_year) FROM years y WHERE y.actorid = g.actorid
               AND film_year <= current_year) AS actor,
           (SELECT list(struct_pack(film, votes, rating, filmid) ORDER BY film_year, filmid)
            FROM credits c WHERE c.actorid = g.actorid AND film_year <= current_year) AS films,
           (SELECT arg_max(tier, film_year) FROM years y WHERE y.actorid = g.actorid
               AND film_year <= current_year) AS quality_class,
           current_year,
           EXISTS (FROM years y WHERE y.actorid = g.actorid AND film_year = current_year) AS is_active
    FROM grid g)"""


def history_sql(through: int, films_table: str = "actor_films") -> str:
    """Return a subquery that builds the SCD Type 2 actor history from ``films_table`` as of load year ``through``."""
    return f"""(
    WITH islands AS (
        SELECT *, max(actor) FILTER (current_year = {through}) OVER (PARTITION BY actorid) AS actor_name,
               current_year - row_number() OVER (PARTITION BY actorid, quality_class,
                   is_active ORDER BY current_year) AS island
        FROM {_snapshots_sql(through, films_table)})
    SELECT actorid, actor_name, quality_class, is_active,
           min(current_year) AS start_date, max(current_year) AS end_date, {through} AS current_year
    FROM islands GROUP BY actorid, actor_name, quality_class, is_active, island)"""


_VALID_IMPORT_ROWS = """(
    SELECT * REPLACE (coalesce(end_date, current_year) AS end_date) FROM actor_history_import
    WHERE actorid IS NOT NULL AND start_date >= 1970 AND start_date <= coalesce(end_date, current_year)
      AND coalesce(end_date, current_year) <= current_year AND current_year <= 1989)"""

ACTOR_YEAR_TIERS = f"""
SELECT actorid, film_year, count(*) AS films, {_RATED_COUNT_SQL} AS rated_films,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating, {_QUALITY_CLASS_SQL} AS quality_class
FROM actor_films WHERE film_year IS NOT NULL GROUP BY actorid, film_year"""

ACTORS_YEARLY_LOAD = f"SELECT * FROM {_snapshots_sql(1975)} WHERE current_year = 1975"

ACTORS_SNAPSHOT_BACKFILL = f"SELECT * FROM {_snapshots_sql(1989)}"

ACTORS_HISTORY_BACKFILL = f"SELECT * FROM {history_sql(1989)}"

ACTORS_HISTORY_INCREMENT = f"SELECT * FROM {history_sql(1973)}"

_CORRECTED_FILMS = upserted_table_sql("actor_films", "actorid, filmid")

ACTORS_SNAPSHOT_RESTATEMENT = f"""
WITH corrected AS {_CORRECTED_FILMS}
SELECT actorid, current_year,
       CASE WHEN o.films IS NULL THEN 'inserted' WHEN n.films IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       o.quality_class AS old_quality_class, n.quality_class AS new_quality_class,
       len(o.films)::INT AS old_films, len(n.films)::INT AS new_films
FROM {_snapshots_sql(1989)} o FULL JOIN {_snapshots_sql(1989, "corrected")} n USING (actorid, current_year)
WHERE (o.actor, o.films, o.quality_class, o.is_active)
      IS DISTINCT FROM (n.actor, n.films, n.quality_class, n.is_active)"""

ACTORS_HISTORY_RESTATEMENT = f"""
WITH corrected AS {_CORRECTED_FILMS},
earlier AS (SELECT * EXCLUDE (actor_name, current_year) FROM {history_sql(1989)}),
later AS (SELECT * EXCLUDE (actor_name, current_year) FROM {history_sql(1989, "corrected")})
SELECT actorid, 'removed' AS change_type, * EXCLUDE (actorid) FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT actorid, 'added', * EXCLUDE (actorid) FROM (FROM later EXCEPT FROM earlier)"""

ACTOR_STREAK_LABELS = f"""
WITH flagged AS (
    SELECT actorid, current_year, quality_class, is_active,
           (row_number() OVER w > 1 AND (quality_class IS DISTINCT FROM lag(quality_class) OVER w
                                         OR is_active != lag(is_active) OVER w))::INT AS change_indicator
    FROM {_snapshots_sql(1989)} WINDOW w AS (PARTITION BY actorid ORDER BY current_year))
SELECT *, (sum(change_indicator) OVER (PARTITION BY actorid ORDER BY current_year))::BIGINT AS streak_identifier
FROM flagged"""

ACTOR_CHANGE_CLASSES = f"""
WITH open_rows AS (
    SELECT * FROM actor_history_import WHERE current_year = 1988 AND actorid IS NOT NULL
           AND (end_date IS NULL OR end_date = 1988)
    QUALIFY row_number() OVER (PARTITION BY actorid
        ORDER BY start_date DESC NULLS LAST, quality_class DESC NULLS LAST, is_active DESC NULLS LAST) = 1),
snapshot AS (SELECT * FROM {_snapshots_sql(1989)} WHERE current_year = 1989)
SELECT coalesce(o.actorid, s.actorid) AS actorid,
       CASE WHEN o.actorid IS NULL THEN 'new' WHEN s.actorid IS NULL THEN 'absent'
            WHEN o.quality_class IS NOT DISTINCT FROM s.quality_class AND o.is_active IS NOT DISTINCT FROM s.is_active
            THEN 'unchanged' ELSE 'changed' END AS change_type,
       o.quality_class AS old_quality_class, o.is_active AS old_is_active,
       s.quality_class AS new_quality_class, s.is_active AS new_is_active
FROM open_rows o FULL JOIN snapshot s ON o.actorid = s.actorid"""

IMPORTED_HISTORY_INCREMENT = f"""
WITH history AS (SELECT DISTINCT actorid, quality_class, is_active, start_date, end_date FROM {_VALID_IMPORT_ROWS}
    WHERE current_year = 1988),
snapshot AS (SELECT * FROM {_snapshots_sql(1989)} WHERE current_year = 1989),
advanced AS (
    SELECT h.* REPLACE (IF(s.actorid IS NULL, h.end_date, 1989) AS end_date)
    FROM history h LEFT JOIN snapshot s ON h.actorid = s.actorid AND h.end_date = 1988
         AND h.quality_class IS NOT DISTINCT FROM s.quality_class AND h.is_active IS NOT DISTINCT FROM s.is_active)
SELECT *, 1989 AS current_year FROM advanced
UNION ALL
SELECT actorid, quality_class, is_active, 1989, 1989, 1989 FROM snapshot
WHERE actorid NOT IN (SELECT actorid FROM advanced WHERE end_date = 1989)"""

ACTOR_HISTORY_CONSTRAINT_CHECK = """
WITH counts AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (actor_name IS NULL) AS actor_name_null,
           count(*) FILTER (start_date IS NULL) AS start_date_null,
           count(*) FILTER (current_year IS NULL) AS current_year_null,
           count(*) FILTER (quality_class NOT IN ('star', 'good', 'average', 'bad')) AS unknown_tier,
           count(*) FILTER (start_date < 1970) AS start_before_1970,
           count(*) FILTER (end_date < start_date) AS end_before_start,
           count(*) FILTER (current_year < start_date) AS load_before_start,
           count(*) FILTER (actorid IS NOT NULL AND actorid NOT IN (SELECT actorid FROM actor_films)) AS unknown_actor
    FROM actor_history_import)
SELECT rule_name, violations, rows_checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE violations)"""

ACTOR_HISTORY_INTERVAL_AUDIT = f"""
WITH usable AS {_VALID_IMPORT_ROWS},
grid AS (SELECT actorid, current_year, unnest(range(min(start_date), current_year + 1)) AS year FROM usable
    GROUP BY actorid, current_year),
years AS (
    SELECT g.actorid, g.current_year, year, count(u.actorid) AS covering,
           count(DISTINCT [u.quality_class, u.is_active::VARCHAR]) AS versions
    FROM grid g LEFT JOIN usable u ON g.actorid = u.actorid AND g.current_year = u.current_year
        AND year BETWEEN start_date AND end_date
    GROUP BY ALL)
SELECT actorid, current_year, count(*) FILTER (covering = 0)::INT AS gap_years,
       count(*) FILTER (covering > 1)::INT AS overlap_years, count(*) FILTER (versions > 1)::INT AS conflict_years
FROM years GROUP BY ALL HAVING gap_years > 0 OR overlap_years > 0"""

ACTOR_HISTORY_REPAIR = f"""
WITH years AS (
    SELECT * FROM (SELECT *, unnest(range(start_date, end_date + 1))::INT AS year FROM {_VALID_IMPORT_ROWS})
    QUALIFY row_number() OVER (PARTITION BY actorid, current_year, year
        ORDER BY start_date DESC, end_date DESC, quality_class DESC NULLS LAST, is_active DESC NULLS LAST) = 1),
islands AS (SELECT *, year - row_number() OVER (PARTITION BY actorid, current_year, quality_class,
    is_active ORDER BY year) AS island FROM years)
SELECT actorid, quality_class, is_active, min(year) AS start_date, max(year) AS end_date, current_year
FROM islands GROUP BY actorid, current_year, quality_class, is_active, island"""

ACTOR_CAREER_SUMMARY = """
SELECT actorid, count(*)::INT AS film_count, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       sum(rating * votes) FILTER (isfinite(rating) AND votes > 0) / sum(votes) FILTER (isfinite(rating)
           AND votes > 0) AS weighted_rating,
       first(rating ORDER BY film_year, filmid) FILTER (isfinite(rating)) AS first_rating,
       last(rating ORDER BY film_year, filmid) FILTER (isfinite(rating)) AS latest_rating,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid) FILTER (isfinite(rating)) AS best_filmid
FROM actor_films WHERE film_year BETWEEN 1970 AND 1989 GROUP BY actorid"""

ACTOR_FILMS_UNNEST = f"""
SELECT actorid, (row_number() OVER (PARTITION BY actorid ORDER BY film_year, filmid))::INT AS film_number,
       filmid, film, votes, rating, quality_class, is_active
FROM actor_films JOIN {_snapshots_sql(1989)} USING (actorid) WHERE film_year BETWEEN 1970 AND 1989
    AND current_year = 1989"""

ACTOR_TIER_TRANSITIONS = f"""
WITH snapshots AS {_snapshots_sql(1989)},
moves AS (
    SELECT s.current_year, IF(p.actorid IS NULL, 'new', coalesce(p.quality_class, 'unrated')) AS from_class,
           coalesce(s.quality_class, 'unrated') AS to_class, count(*) AS actors,
           count(*) FILTER (s.is_active) AS active_actors
    FROM snapshots s LEFT JOIN snapshots p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
    GROUP BY ALL)
SELECT *, actors / sum(actors) OVER (PARTITION BY current_year, from_class) AS share FROM moves"""

TOP_ACTORS_PER_YEAR = f"""
WITH careers AS (
    SELECT current_year, quality_class, actorid, coalesce(sum(votes), 0)::BIGINT AS career_votes
    FROM {_snapshots_sql(1989)} JOIN actor_films USING (actorid)
    WHERE is_active AND quality_class IS NOT NULL AND film_year BETWEEN 1970 AND current_year GROUP BY ALL)
SELECT current_year, quality_class,
       (row_number() OVER (PARTITION BY current_year, quality_class ORDER BY career_votes DESC,
           actorid))::INT AS place, actorid, career_votes
FROM careers QUALIFY place <= 10"""

FILM_CAST_TIERS_AS_OF = f"""
SELECT filmid, film_year, count(*) AS cast_size,
       count(*) FILTER (quality_class = 'star') AS star_actors, count(*) FILTER (quality_class = 'good') AS good_actors,
       count(*) FILTER (quality_class = 'average') AS average_actors,
       count(*) FILTER (quality_class = 'bad') AS bad_actors,
       count(*) FILTER (quality_class IS NULL) AS untiered_actors
FROM actor_films f LEFT JOIN {_snapshots_sql(1989)} s ON s.actorid = f.actorid AND current_year = film_year - 1
WHERE film_year BETWEEN 1970 AND 1989 GROUP BY filmid, film_year"""

FREQUENT_COSTARS = """
SELECT a.actorid AS actorid_a, b.actorid AS actorid_b, count(*) AS shared_films,
       min(least(a.film_year, b.film_year)) AS first_year, max(greatest(a.film_year, b.film_year)) AS last_year
FROM actor_films a JOIN actor_films b ON a.filmid = b.filmid AND a.actorid < b.actorid GROUP BY ALL
HAVING count(*) > 1"""
