"""Reference SQL (DuckDB dialect) for the file-producing jobs and the text round trips.

Rounding half up is computed in integers: a mean of half-star ratings is
s2 / (2 n) with s2 twice the sum, so its hundredths rounded half up are
(100 s2 + n) // (2 n). Round trips are stated as the text transformation the
written-then-read files must amount to.
"""

from reelvox.plans.ratings_sql import (
    CATALOGUE_CTE,
    GENRES_CTE,
    PROFILES_CTE,
    TITLED_CTE,
    VALID_RATINGS_CTE,
)
from reelvox.plans.reviews_sql import (
    REVIEW_TOKENS_SQL,
    REVIEWS_PER_ASPECT_SQL,
    REVIEWS_PER_CATEGORY_SQL,
    TOP_NEGATIVE_ASPECT_SQL,
    TOP_NEGATIVE_WORDS_SQL,
    TOP_POSITIVE_ASPECT_SQL,
    TOP_POSITIVE_WORDS_SQL,
    TOP_RELATED_WORDS_SQL,
    FREQUENT_WORDS_SQL,
)

_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _hundredths(s2: str, n: str) -> str:
    return f"(100 * {s2} + {n}) // (2 * {n})"


def _fmt(h: str) -> str:
    return f"(({h}) // 100)::VARCHAR || '.' || lpad((({h}) % 100)::VARCHAR, 2, '0')"


def _fmt_mean(s2: str, n: str) -> str:
    return _fmt(_hundredths(s2, n))


MOVIE_RATING_REPORT_SQL = "WITH " + ",".join([VALID_RATINGS_CTE, CATALOGUE_CTE]) + f"""
, s AS (
  SELECT v.movie_id, coalesce({_strip('c.title')}, 'Unknown') AS title, count(*) AS n,
         CAST(round(sum(v.rating * 2)) AS BIGINT) AS s2, avg(v.rating) AS a
  FROM valid v LEFT JOIN catalogue c ON v.movie_id = c.movie_id
  GROUP BY v.movie_id, c.title),
best AS (
  SELECT * FROM s WHERE n >= 5 AND a > 0
  ORDER BY a DESC, CAST(movie_id AS VARCHAR) LIMIT 1)
SELECT title AS key,
       'AverageRating: ' || {_fmt_mean('s2', 'n')} || ' (TotalRatings: ' || n || ')' AS value
FROM s
UNION ALL
SELECT title || ' is the highest rated movie with an average rating of ' || {_fmt_mean('s2', 'n')}
       || ' among movies with at least 5 ratings' AS key, '' AS value
FROM best WHERE title <> ''
"""

GENRE_RATING_REPORT_SQL = "WITH " + ",".join([VALID_RATINGS_CTE, CATALOGUE_CTE, GENRES_CTE]) + f"""
, s AS (
  SELECT genre, count(*) AS n, CAST(round(sum(rating * 2)) AS BIGINT) AS s2
  FROM valid JOIN tags USING (movie_id) GROUP BY genre)
SELECT genre AS key, 'Average Rating: ' || {_fmt_mean('s2', 'n')} || ', Count: ' || n AS value
FROM s
"""

_RATED = """
rated AS (SELECT v.movie_id, v.rating, p.gender, p.age_group
          FROM valid v JOIN profiles p USING (user_id))"""


def _group_mean(condition: str, empty: str) -> str:
    n = f"count(r.rating) FILTER (WHERE {condition})"
    s2 = f"CAST(round(sum(r.rating * 2) FILTER (WHERE {condition})) AS BIGINT)"
    return f"CASE WHEN {n} = 0 THEN '{empty}' ELSE {_fmt_mean(s2, n)} END"


GENDER_RATING_REPORT_SQL = "WITH " + ",".join(
    [VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, TITLED_CTE, _RATED]) + f"""
SELECT t.title AS key,
       'Male: ' || {_group_mean("r.gender = 'M'", '0.00')}
       || ', Female: ' || {_group_mean("r.gender = 'F'", '0.00')} AS value
FROM titled t LEFT JOIN rated r USING (movie_id)
GROUP BY t.movie_id, t.title
"""

AGE_GROUP_RATING_REPORT_SQL = "WITH " + ",".join(
    [VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, TITLED_CTE, _RATED]) + f"""
SELECT t.title AS key,
       '0-18: ' || {_group_mean("r.age_group = '0-18'", 'NA')}
       || '   18-35: ' || {_group_mean("r.age_group = '18-35'", 'NA')}
       || '   35-50: ' || {_group_mean("r.age_group = '35-50'", 'NA')}
       || '   50+: ' || {_group_mean("r.age_group = '50+'", 'NA')} AS value
FROM titled t LEFT JOIN rated r USING (movie_id)
GROUP BY t.movie_id, t.title
"""

PREPARE_REVIEW_TOKENS_SQL = REVIEW_TOKENS_SQL

REVIEW_COUNT_REPORTS_SQL = f"""
SELECT 'word' AS report, word AS key, frequency AS count FROM ({FREQUENT_WORDS_SQL})
UNION ALL
SELECT 'category', category, n_reviews FROM ({REVIEWS_PER_CATEGORY_SQL})
UNION ALL
SELECT 'aspect', aspect, n_reviews FROM ({REVIEWS_PER_ASPECT_SQL})
"""

ASPECT_SENTIMENT_REPORT_SQL = f"""
SELECT 'positive' AS sentiment, aspect, n_opinions FROM ({TOP_POSITIVE_ASPECT_SQL})
UNION ALL
SELECT 'negative', aspect, n_opinions FROM ({TOP_NEGATIVE_ASPECT_SQL})
"""

CATEGORY_WORD_REPORT_SQL = f"""
SELECT 'positive' AS list, category, word, score, word_rank FROM ({TOP_POSITIVE_WORDS_SQL})
UNION ALL
SELECT 'negative', category, word, score, word_rank FROM ({TOP_NEGATIVE_WORDS_SQL})
UNION ALL
SELECT 'related', category, word, score, word_rank FROM ({TOP_RELATED_WORDS_SQL})
"""

INGEST_RATING_FILES_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, movie_id, rating, ts, file FROM valid
"""

MOVIE_FILE_ROUND_TRIP_SQL = f"""
WITH lines AS (
  SELECT coalesce(movie_id::VARCHAR, '') || ', ' || coalesce(title, '') || ', '
         || coalesce(genres, '') AS line FROM movies)
SELECT {_strip("regexp_extract(line, '^([^,]*),([^,]*),(.*)$', 1)")} AS movie_id,
       {_strip("regexp_extract(line, '^([^,]*),([^,]*),(.*)$', 2)")} AS title,
       {_strip("regexp_extract(line, '^([^,]*),([^,]*),(.*)$', 3)")} AS genres
FROM lines
"""

RATING_FILES_ROUND_TRIP_SQL = f"""
WITH lines AS (
  SELECT string_split(coalesce(user_id::VARCHAR, '') || ', ' || coalesce(movie_id::VARCHAR, '')
                      || ', ' || coalesce(rating, '') || ', ' || coalesce(ts::VARCHAR, ''), ',')
           AS f, file
  FROM ratings)
SELECT coalesce({_strip('f[1]')}, '') AS user_id, coalesce({_strip('f[2]')}, '') AS movie_id,
       coalesce({_strip('f[3]')}, '') AS rating, coalesce({_strip('f[4]')}, '') AS ts, file
FROM lines
"""

USER_FILE_ROUND_TRIP_SQL = f"""
WITH lines AS (
  SELECT string_split(coalesce(user_id::VARCHAR, '') || ', ' || coalesce(gender, '') || ', '
                      || coalesce(age::VARCHAR, '') || ', ' || coalesce(occupation, '') || ', '
                      || coalesce(zip, ''), ',') AS f
  FROM users),
fields AS (
  SELECT {_strip('f[1]')} AS user_id, {_strip('f[2]')} AS gender, {_strip('f[3]')} AS age_text,
         {_strip('f[4]')} AS occupation, {_strip('f[5]')} AS zip
  FROM lines)
SELECT user_id, gender, TRY_CAST(age_text AS INTEGER) AS age, occupation, zip
FROM fields
WHERE regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INTEGER) IS NOT NULL
"""

REVIEW_FILE_ROUND_TRIP_SQL = """
WITH lines AS (
  SELECT string_split(coalesce(review_id::VARCHAR, '') || ';'
                      || coalesce(regexp_replace(review, '[\\r\\n]', ' ', 'g'), '') || ';'
                      || coalesce(category, '') || ';' || coalesce(aspect, '') || ';'
                      || coalesce(sentiment, ''), ';') AS f
  FROM hotel_reviews)
SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS review, nullif(f[3], '') AS category,
       nullif(f[4], '') AS aspect, nullif(f[5], '') AS sentiment
FROM lines
"""

STOPWORD_FILE_ROUND_TRIP_SQL = "SELECT word FROM stopwords"

TOKEN_FILE_ROUND_TRIP_SQL = f"""
SELECT review_id::VARCHAR AS review_id, word, category, aspect, sentiment
FROM ({REVIEW_TOKENS_SQL})
"""
