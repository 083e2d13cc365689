"""Reference SQL (DuckDB dialect) for the models whose result SQL can state exactly."""

from reelvox.plans.ratings_sql import VALID_RATINGS_CTE

CURRENT_CTE = """
cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC NULLS LAST, file DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

MOVIE_SIMILARITY_SQL = "WITH " + ",".join([VALID_RATINGS_CTE, CURRENT_CTE]) + """
, pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS dot,
         sum(a.rating * a.rating) AS sq_a, sum(b.rating * b.rating) AS sq_b, count(*) AS n_common
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id
  HAVING count(*) >= 20),
scored AS (
  SELECT movie_id, similar_id,
         CASE WHEN sq_a > 0 AND sq_b > 0 THEN dot / (sqrt(sq_a) * sqrt(sq_b)) END AS similarity,
         n_common
  FROM pairs)
SELECT movie_id, CAST(rk AS INTEGER) AS sim_rank, similar_id, similarity, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY similarity DESC NULLS LAST, CAST(similar_id AS VARCHAR)) AS rk
  FROM scored)
WHERE rk <= 10
"""
