"""Reference SQL (DuckDB dialect) for the rating-line quality checks.

Each constant computes, over views named ``movies``, ``users`` and
``ratings``, the same rows as the function of the same name in
:mod:`reelvox.plans.rating_quality`.
"""

from reelvox.plans.ratings_sql import VALID_RATINGS_CTE

_T = r"regexp_replace(rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_VALID = f"coalesce(regexp_full_match({_T}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)"

_WATERMARKS_CTE = """
marks AS (
  SELECT file, max(file_max) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark
  FROM (SELECT file, max(ts) AS file_max FROM ratings GROUP BY file)
)"""

RATING_QUARANTINE_SQL = f"""
SELECT user_id, movie_id, rating, ts, file,
       CASE WHEN rating IS NULL OR {_T} = '' THEN 'missing'
            WHEN regexp_full_match({_T}, '(?i)[+-]?(nan|inf|infinity)') THEN 'not_finite'
            ELSE 'unparsable' END AS reason
FROM ratings WHERE NOT {_VALID}
"""

RATING_FILE_AUDIT_SQL = "WITH " + _WATERMARKS_CTE + f"""
SELECT r.file, count(*) AS n_lines,
       count(*) FILTER (WHERE {_VALID}) AS n_valid,
       count(*) FILTER (WHERE NOT {_VALID}) AS n_invalid,
       min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE ts < m.watermark - 86400) AS n_late
FROM ratings r JOIN marks m USING (file)
GROUP BY r.file
"""

LATE_RATING_LINES_SQL = "WITH " + _WATERMARKS_CTE + """
SELECT user_id, movie_id, rating, ts, file, m.watermark - ts AS lateness_s
FROM ratings JOIN marks m USING (file)
WHERE ts IS NOT NULL AND ts < m.watermark - 86400
"""

DUPLICATE_RATING_LINES_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS n_lines, count(DISTINCT file) AS n_files
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) > 1
"""

CURRENT_USER_RATINGS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, movie_id, rating, ts, file FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC NULLS LAST, file DESC, rating DESC) AS rn
  FROM valid)
WHERE rn = 1
"""

UNKNOWN_REFERENCE_AUDIT_SQL = f"""
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n_lines,
       count(*) FILTER (WHERE {_VALID}) AS n_valid
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
UNION ALL
SELECT 'user' AS kind, user_id AS id, count(*) AS n_lines,
       count(*) FILTER (WHERE {_VALID}) AS n_valid
FROM ratings WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
"""
