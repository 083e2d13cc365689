"""Reference SQL (DuckDB dialect) for the rating analyses, used to check them.

Each constant computes, over views named ``movies``, ``users`` and ``ratings``,
the same rows as the function of the same name in :mod:`reelvox.plans.ratings`,
written in the most direct way: one row per rating line, no pre-aggregation.
Means are over half-star ratings, whose sums are exact, so both engines agree
to the bit; standard deviations are compared with a tolerance.
"""

# Removes code points up to U+0020 from both ends of a text.
_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


VALID_RATINGS_CTE = f"""
valid AS (
  SELECT user_id, movie_id, TRY_CAST(t AS DOUBLE) AS rating, ts, file
  FROM (SELECT *, {_strip('rating')} AS t FROM ratings)
  WHERE regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
)"""

CATALOGUE_CTE = """
catalogue AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1
)"""

PROFILES_CTE = f"""
profiles AS (
  SELECT user_id, {_strip('gender')} AS gender, age, occupation, zip,
         CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
              WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END AS age_group
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                                          occupation DESC NULLS LAST, zip DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1
)"""

GENRES_CTE = f"""
tags AS (
  SELECT movie_id, genre FROM (
    SELECT movie_id, {_strip('tag')} AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS tag
          FROM catalogue WHERE genres IS NOT NULL))
  WHERE genre <> ''
)"""

TITLED_CTE = f"""
titled AS (
  SELECT movie_id, {_strip('title')} AS title FROM catalogue
  WHERE {_strip('title')} <> ''
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ITEM_RATING_SUMMARY_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE) + f"""
SELECT v.movie_id, coalesce({_strip('c.title')}, 'Unknown') AS title,
       avg(v.rating) AS avg_rating, count(*) AS n_ratings
FROM valid v LEFT JOIN catalogue c ON v.movie_id = c.movie_id
GROUP BY v.movie_id, c.title
"""

BEST_RATED_ITEM_SQL = f"""
SELECT * FROM ({ITEM_RATING_SUMMARY_SQL})
WHERE n_ratings >= 5 AND avg_rating > 0
ORDER BY avg_rating DESC, CAST(movie_id AS VARCHAR) ASC
LIMIT 1
"""

GENRE_RATING_SUMMARY_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, GENRES_CTE) + """
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN tags USING (movie_id)
GROUP BY genre
"""

RATING_BY_GENDER_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, TITLED_CTE) + """
, rated AS (SELECT v.movie_id, v.rating, p.gender FROM valid v JOIN profiles p USING (user_id))
SELECT t.movie_id, t.title,
       coalesce(avg(r.rating) FILTER (WHERE r.gender = 'M'), 0.0) AS male_avg,
       coalesce(avg(r.rating) FILTER (WHERE r.gender = 'F'), 0.0) AS female_avg
FROM titled t LEFT JOIN rated r USING (movie_id)
GROUP BY t.movie_id, t.title
"""

RATING_BY_AGE_GROUP_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, TITLED_CTE) + """
, rated AS (SELECT v.movie_id, v.rating, p.age_group FROM valid v JOIN profiles p USING (user_id))
SELECT t.movie_id, t.title,
       avg(r.rating) FILTER (WHERE r.age_group = '0-18') AS avg_0_18,
       avg(r.rating) FILTER (WHERE r.age_group = '18-35') AS avg_18_35,
       avg(r.rating) FILTER (WHERE r.age_group = '35-50') AS avg_35_50,
       avg(r.rating) FILTER (WHERE r.age_group = '50+') AS avg_50_plus
FROM titled t LEFT JOIN rated r USING (movie_id)
GROUP BY t.movie_id, t.title
"""

CURRENT_MOVIE_CATALOGUE_SQL = _with(CATALOGUE_CTE) + "SELECT movie_id, title, genres FROM catalogue"

CURRENT_USER_PROFILES_SQL = """
SELECT user_id, gender, age, occupation, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                                        occupation DESC NULLS LAST, zip DESC NULLS LAST) AS rn
  FROM users) WHERE rn = 1
"""

MOVIE_GENRES_SQL = _with(CATALOGUE_CTE, GENRES_CTE) + "SELECT movie_id, genre FROM tags"

USER_AGE_GROUPS_SQL = _with(PROFILES_CTE) + "SELECT user_id, age, age_group FROM profiles"

RATINGS_WITH_USER_PROFILE_SQL = _with(VALID_RATINGS_CTE, PROFILES_CTE) + """
SELECT v.user_id, v.movie_id, v.rating, v.ts, v.file, p.gender, p.age, p.age_group
FROM valid v JOIN profiles p USING (user_id)
"""

GENRE_GENDER_RATINGS_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, GENRES_CTE) + """
SELECT genre, gender, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN profiles USING (user_id) JOIN tags USING (movie_id)
WHERE gender IN ('M', 'F')
GROUP BY genre, gender
"""

GENRE_AGE_GROUP_RATINGS_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, PROFILES_CTE, GENRES_CTE) + """
SELECT genre, age_group, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN profiles USING (user_id) JOIN tags USING (movie_id)
WHERE age_group IS NOT NULL
GROUP BY genre, age_group
"""

OCCUPATION_RATING_SUMMARY_SQL = _with(VALID_RATINGS_CTE, PROFILES_CTE) + """
SELECT occupation, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users
FROM valid JOIN profiles USING (user_id)
GROUP BY occupation
"""

USER_RATING_SUMMARY_SQL = _with(VALID_RATINGS_CTE) + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY user_id
"""

RATING_HISTOGRAM_PER_MOVIE_SQL = _with(VALID_RATINGS_CTE) + """
SELECT movie_id, rating, count(*) AS n FROM valid GROUP BY movie_id, rating
"""

RATING_SPREAD_PER_MOVIE_SQL = _with(VALID_RATINGS_CTE) + """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid GROUP BY movie_id HAVING count(*) >= 2
"""

MOST_RATED_MOVIES_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE) + f"""
, per_movie AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
  FROM valid GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, CAST(p.movie_id AS VARCHAR)) AS INTEGER)
         AS movie_rank,
       p.movie_id, coalesce({_strip('c.title')}, 'Unknown') AS title, n_ratings, n_users
FROM per_movie p LEFT JOIN catalogue c USING (movie_id)
ORDER BY movie_rank LIMIT 10
"""

TOP_MOVIES_PER_GENRE_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, GENRES_CTE) + f"""
, stats AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
  FROM valid GROUP BY movie_id HAVING count(*) >= 5),
ranked AS (
  SELECT g.genre, s.movie_id, {_strip('c.title')} AS title, s.avg_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY s.avg_rating DESC, CAST(s.movie_id AS VARCHAR)) AS rk
  FROM stats s JOIN (SELECT DISTINCT movie_id, genre FROM tags) g USING (movie_id)
  JOIN catalogue c USING (movie_id))
SELECT genre, CAST(rk AS INTEGER) AS movie_rank, movie_id, title, avg_rating, n_ratings
FROM ranked WHERE rk <= 10
"""

MONTHLY_RATING_ACTIVITY_SQL = _with(VALID_RATINGS_CTE) + """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM valid WHERE ts IS NOT NULL GROUP BY 1
"""

GENRE_RATING_BY_YEAR_SQL = _with(VALID_RATINGS_CTE, CATALOGUE_CTE, GENRES_CTE) + """
SELECT genre, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN tags USING (movie_id)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

RATING_BY_DEMOGRAPHIC_SEGMENT_SQL = _with(VALID_RATINGS_CTE, PROFILES_CTE) + """
SELECT movie_id, gender, age_group, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid JOIN profiles USING (user_id)
GROUP BY movie_id, gender, age_group
"""

RATING_TREND_PER_MOVIE_SQL = _with(VALID_RATINGS_CTE) + """
SELECT movie_id,
       strftime(make_timestamp(ts * 1000000), '%Y') || '-Q'
         || CAST(quarter(make_timestamp(ts * 1000000)) AS VARCHAR) AS quarter,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2
"""

GENRE_SHARE_BY_AGE_GROUP_SQL = f"""
WITH c AS ({GENRE_AGE_GROUP_RATINGS_SQL})
SELECT age_group, genre, n_ratings,
       n_ratings / sum(n_ratings) OVER (PARTITION BY age_group) AS share
FROM c
"""

RATER_RETENTION_COHORTS_SQL = "WITH " + VALID_RATINGS_CTE + """,
active AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS m FROM valid WHERE ts IS NOT NULL),
joined AS (SELECT user_id, min(m) AS first FROM active GROUP BY user_id),
sizes AS (SELECT first, count(*) AS n_cohort FROM joined GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(datediff('month', first, m) AS INTEGER) AS months_since, n_cohort,
       count(*) AS n_active, count(*) / n_cohort AS retention
FROM active JOIN joined USING (user_id) JOIN sizes USING (first)
GROUP BY first, m, n_cohort
"""

EVENTS_CTE = VALID_RATINGS_CTE + """,
events AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM valid WHERE ts IS NOT NULL)"""

RATING_FEATURES_AT_RATING_TIME_SQL = _with(EVENTS_CTE, CATALOGUE_CTE, GENRES_CTE) + """,
genre_events AS (SELECT e.*, genre FROM events e JOIN (SELECT DISTINCT movie_id, genre FROM tags) USING (movie_id)),
tastes AS (SELECT *, avg(rating) OVER (PARTITION BY user_id, genre ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS taste
           FROM genre_events),
genres_before AS (SELECT user_id, movie_id, ts, rating, avg(taste) AS genre_avg FROM tastes GROUP BY ALL)
SELECT e.user_id, e.movie_id, e.ts, e.rating, count(*) OVER of_user AS user_n, avg(e.rating) OVER of_user AS user_avg,
       count(*) OVER of_movie AS movie_n, avg(e.rating) OVER of_movie AS movie_avg, genre_avg
FROM events e LEFT JOIN genres_before g ON (e.user_id, e.movie_id, e.ts, e.rating) = (g.user_id, g.movie_id, g.ts, g.rating)
WINDOW of_user AS (PARTITION BY e.user_id ORDER BY e.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_movie AS (PARTITION BY e.movie_id ORDER BY e.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_BURSTS_SQL = _with(EVENTS_CTE) + """,
dated AS (SELECT *, make_timestamp(ts * 1000000)::DATE AS day FROM events),
daily AS (SELECT movie_id, day, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating FROM dated GROUP BY ALL)
SELECT d.movie_id, d.day, d.n_users, coalesce(r.n, 0) / 28 AS usual_users, d.avg_rating,
       (SELECT avg(rating) FROM dated b WHERE b.movie_id = d.movie_id AND b.day < d.day) AS avg_before
FROM daily d
LEFT JOIN (SELECT a.movie_id, a.day, CAST(sum(b.n_users) AS BIGINT) AS n FROM daily a JOIN daily b
           ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL) r
  ON r.movie_id = d.movie_id AND r.day = d.day
JOIN (SELECT movie_id, min(day) AS first_day FROM daily GROUP BY ALL) f ON f.movie_id = d.movie_id
WHERE d.n_users >= 5 AND 28 * d.n_users >= 5 * coalesce(r.n, 0) AND d.day - f.first_day >= 28
"""

FILM_RATINGS_ACROSS_IDS_SQL = "WITH RECURSIVE " + VALID_RATINGS_CTE + r""",
keys AS (SELECT DISTINCT movie_id, array_to_string(list_filter(list_transform(
           regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w)), lambda w: w <> 'the'), ' ') AS key FROM movies),
links AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM keys a JOIN keys b ON a.key = b.key AND a.key <> ''),
reached AS (SELECT DISTINCT movie_id AS a, movie_id AS b FROM movies
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
films AS (SELECT a AS movie_id, min(b) AS film_id FROM reached GROUP BY a),
rated AS (SELECT film_id, count(*) AS n, avg(rating) AS mean FROM valid JOIN films USING (movie_id) GROUP BY film_id)
SELECT film_id, list(movie_id ORDER BY movie_id) AS movie_ids, coalesce(any_value(n), 0) AS n_ratings, any_value(mean) AS avg_rating
FROM films LEFT JOIN rated USING (film_id) GROUP BY film_id
"""
