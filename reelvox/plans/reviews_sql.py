"""Reference SQL (DuckDB dialect) for the review analyses, used to check them.

Each constant computes, over views named ``hotel_reviews`` and ``stopwords``,
the same rows as the function of the same name in :mod:`reelvox.plans.reviews`.
RE2's ``[[:punct:]]`` and ``[[:space:]]`` are the same ASCII classes as Java's
``\\p{Punct}`` and ``\\s``.
"""

_CLEAN = "trim(regexp_replace(lower(review), '[[:punct:]0-9[:space:]]+', ' ', 'g'), ' ')"

VISIBLE_TEXT = r"regexp_matches(review, '[^\x00-\x20]')"

CLEANED_CTE = f"""
cleaned AS (
  SELECT review_id, {_CLEAN} AS clean_review, category, aspect, sentiment
  FROM hotel_reviews
  WHERE review IS NOT NULL AND review <> '' AND review <> ' '
)"""

RAW_TOKENS_CTE = """
raw_tokens AS (
  SELECT review_id, CAST(pos AS INTEGER) AS position, word, category, aspect, sentiment FROM (
    SELECT review_id, unnest(string_split(clean_review, ' ')) AS word,
           unnest(generate_series(1, len(string_split(clean_review, ' ')))) AS pos,
           category, aspect, sentiment
    FROM cleaned)
  WHERE word <> ''
)"""

TOKENS_CTE = """
tokens AS (
  SELECT review_id, word, category, aspect, sentiment FROM raw_tokens
  WHERE word NOT IN (SELECT word FROM stopwords)
)"""

TOKENS_WITH = "WITH " + ",".join([CLEANED_CTE, RAW_TOKENS_CTE, TOKENS_CTE])

NONEMPTY_REVIEWS_SQL = """
SELECT * FROM hotel_reviews WHERE review IS NOT NULL AND review <> '' AND review <> ' '
"""

NONBLANK_REVIEWS_SQL = f"SELECT * FROM hotel_reviews WHERE {VISIBLE_TEXT}"

CLEAN_REVIEW_TEXT_SQL = "WITH " + CLEANED_CTE + " SELECT * FROM cleaned"

RAW_REVIEW_TOKENS_SQL = "WITH " + CLEANED_CTE + "," + RAW_TOKENS_CTE + " SELECT * FROM raw_tokens"

REVIEW_TOKENS_SQL = TOKENS_WITH + " SELECT * FROM tokens"

FREQUENT_WORDS_SQL = TOKENS_WITH + """
SELECT word, count(*) AS frequency FROM tokens WHERE review_id IS NOT NULL
GROUP BY word HAVING count(*) > 500
"""

REVIEWS_PER_CATEGORY_SQL = TOKENS_WITH + """
SELECT category, count(DISTINCT review_id) AS n_reviews FROM tokens GROUP BY category
"""

REVIEWS_PER_ASPECT_SQL = TOKENS_WITH + """
SELECT aspect, count(DISTINCT review_id) AS n_reviews FROM tokens GROUP BY aspect
"""


def _top_aspect(sentiment: str) -> str:
    return f"""
SELECT lower(aspect) AS aspect, count(*) AS n_opinions
FROM hotel_reviews
WHERE {VISIBLE_TEXT} AND lower(sentiment) = '{sentiment}' AND aspect IS NOT NULL
GROUP BY lower(aspect)
ORDER BY n_opinions DESC, aspect ASC
LIMIT 1
"""


TOP_POSITIVE_ASPECT_SQL = _top_aspect("positive")
TOP_NEGATIVE_ASPECT_SQL = _top_aspect("negative")


def _top_words(condition: str) -> str:
    return TOKENS_WITH + f"""
, scores AS (
  SELECT category, word, count(*) AS score FROM tokens
  WHERE review_id IS NOT NULL AND {condition}
  GROUP BY category, word)
SELECT category, word, score, CAST(rk AS INTEGER) AS word_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, word ASC) AS rk
  FROM scores)
WHERE rk <= 5
"""


TOP_POSITIVE_WORDS_SQL = _top_words("lower(sentiment) = 'positive'")
TOP_NEGATIVE_WORDS_SQL = _top_words("lower(sentiment) = 'negative'")
TOP_RELATED_WORDS_SQL = _top_words("TRUE")

SENTIMENT_SHARE_BY_ASPECT_SQL = f"""
WITH s AS (
  SELECT lower(aspect) AS aspect, lower(sentiment) AS sentiment FROM hotel_reviews
  WHERE {VISIBLE_TEXT} AND aspect IS NOT NULL)
SELECT aspect,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment IS NULL
                          OR sentiment NOT IN ('positive', 'negative', 'neutral')) AS n_other,
       CASE WHEN count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) > 0
            THEN (count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE
                 / count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) END
         AS positive_share
FROM s GROUP BY aspect
"""

CATEGORY_ASPECT_MATRIX_SQL = """
SELECT category, aspect, count(*) AS n_opinions, count(DISTINCT review_id) AS n_reviews
FROM hotel_reviews GROUP BY category, aspect
"""

REVIEW_LABEL_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT review_id, review, category, aspect, sentiment,
         CASE WHEN review_id IS NULL THEN 'missing_id'
              WHEN review IS NULL OR NOT {VISIBLE_TEXT} THEN 'blank_text'
              WHEN category IS NULL OR aspect IS NULL THEN 'missing_category'
              WHEN sentiment IS NULL
                   OR lower(sentiment) NOT IN ('positive', 'negative', 'neutral')
                THEN 'unknown_sentiment' END AS reason
  FROM hotel_reviews)
WHERE reason IS NOT NULL
"""

REVIEW_LENGTH_BY_CATEGORY_SQL = "WITH " + CLEANED_CTE + """
, lengths AS (
  SELECT review_id, category,
         max(len(list_filter(string_split(clean_review, ' '), lambda x: x <> ''))) AS n_words
  FROM cleaned WHERE review_id IS NOT NULL GROUP BY review_id, category)
SELECT category, count(*) AS n_reviews, avg(n_words) AS avg_words, max(n_words) AS max_words
FROM lengths GROUP BY category
"""

VOCABULARY_PER_CATEGORY_SQL = TOKENS_WITH + """
SELECT category, count(*) AS n_tokens, count(DISTINCT word) AS n_words,
       count(DISTINCT review_id) AS n_reviews
FROM tokens WHERE review_id IS NOT NULL GROUP BY category
"""

TFIDF_TOP_WORDS_PER_CATEGORY_SQL = TOKENS_WITH + """
, tf AS (
  SELECT category, word, count(*) AS tf FROM tokens
  WHERE review_id IS NOT NULL AND category IS NOT NULL GROUP BY category, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT category) AS n FROM tf),
scored AS (
  SELECT category, word, tf, tf * ln(n.n::DOUBLE / df) AS score
  FROM tf JOIN df USING (word), n)
SELECT category, CAST(rk AS INTEGER) AS word_rank, word, tf, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, tf DESC, word) AS rk
  FROM scored WHERE score > 0)
WHERE rk <= 5
"""

WORD_POLARITY_SCORES_SQL = TOKENS_WITH + """
SELECT word, n_pos, n_neg, (n_pos - n_neg)::DOUBLE / (n_pos + n_neg) AS polarity FROM (
  SELECT word,
         count(*) FILTER (WHERE lower(sentiment) = 'positive') AS n_pos,
         count(*) FILTER (WHERE lower(sentiment) = 'negative') AS n_neg
  FROM tokens WHERE review_id IS NOT NULL GROUP BY word)
WHERE n_pos + n_neg >= 20
"""

DUPLICATE_OPINION_ROWS_SQL = """
SELECT review_id, review, category, aspect, sentiment, count(*) AS n_copies
FROM hotel_reviews GROUP BY ALL HAVING count(*) > 1
"""

ASPECT_SENTIMENT_BY_CATEGORY_SQL = f"""
WITH s AS (
  SELECT category, lower(aspect) AS aspect, lower(sentiment) AS sentiment FROM hotel_reviews
  WHERE {VISIBLE_TEXT} AND aspect IS NOT NULL)
SELECT category, aspect,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment IS NULL
                          OR sentiment NOT IN ('positive', 'negative', 'neutral')) AS n_other
FROM s GROUP BY category, aspect
"""

TWO_SYLLABLE_WORDS_SQL = "WITH " + CLEANED_CTE + """,
texts AS (
  SELECT list_filter(string_split(clean_review, ' '), lambda x: x <> '') AS words FROM cleaned WHERE review_id IS NOT NULL),
single AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM texts) GROUP BY word),
pairs AS (
  SELECT first_word, second_word, count(*) AS n_pairs
  FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM texts WHERE len(words) > 1)
  GROUP BY ALL HAVING count(*) >= 20)
SELECT first_word, second_word, n_pairs,
       ln(n_pairs * (SELECT sum(n) FROM single)::DOUBLE / (a.n::DOUBLE * b.n)) AS score
FROM pairs JOIN single a ON a.word = first_word JOIN single b ON b.word = second_word
"""

ASPECT_SENTIMENT_TREND_SQL = f"""
WITH posted AS (
  SELECT review_id, date_trunc('month', make_timestamp(min(posted_at) * 1000000))::DATE AS first
  FROM review_posts WHERE posted_at IS NOT NULL GROUP BY review_id),
monthly AS (
  SELECT lower(aspect) AS aspect, first, count(*) FILTER (WHERE lower(sentiment) = 'positive') AS n_positive,
         count(*) FILTER (WHERE lower(sentiment) = 'negative') AS n_negative
  FROM hotel_reviews JOIN posted USING (review_id)
  WHERE aspect IS NOT NULL AND {VISIBLE_TEXT} AND lower(sentiment) IN ('positive', 'negative')
  GROUP BY 1, 2)
SELECT m.aspect, strftime(m.first, '%Y-%m') AS month, m.n_positive, m.n_negative,
       m.n_positive / (m.n_positive + m.n_negative) AS positive_share,
       m.n_positive / (m.n_positive + m.n_negative) - b.n_positive / (b.n_positive + b.n_negative) AS share_change
FROM monthly m LEFT JOIN monthly b ON b.aspect = m.aspect AND b.first = m.first - INTERVAL 1 MONTH
"""

REVIEW_SENTIMENT_CONSISTENCY_SQL = f"""
WITH r AS (SELECT * FROM hotel_reviews WHERE review_id IS NOT NULL AND {VISIBLE_TEXT}),
whole AS (
  SELECT review_id, coalesce(bool_or(lower(sentiment) = 'positive'), false)
                    AND coalesce(bool_or(lower(sentiment) = 'negative'), false) AS disagrees
  FROM r GROUP BY review_id)
SELECT review_id, category, disagrees, avg(disagrees::INT) OVER (PARTITION BY category) AS category_share
FROM (SELECT DISTINCT review_id, category FROM r) JOIN whole USING (review_id)
"""

TYPICAL_REVIEWS_PER_ASPECT_SQL = TOKENS_WITH + """,
held AS (SELECT DISTINCT review_id, word FROM tokens WHERE review_id IS NOT NULL),
weights AS (SELECT word, ln((SELECT count(DISTINCT review_id) FROM held) / count(*)) AS weight FROM held GROUP BY word),
vectors AS (SELECT review_id, word, weight / sqrt(sum(weight * weight) OVER review) AS share, count(*) OVER review AS n_words,
                   sum(weight) OVER review AS total_weight
            FROM held JOIN weights USING (word) WINDOW review AS (PARTITION BY review_id)),
members AS (SELECT DISTINCT review_id, lower(aspect) AS aspect, lower(sentiment) AS sentiment FROM tokens
            WHERE aspect IS NOT NULL AND lower(sentiment) IN ('positive', 'negative')),
said AS (SELECT * FROM vectors JOIN members USING (review_id) WHERE total_weight > 0),
sums AS (SELECT aspect, sentiment, word, sum(share) AS total FROM said GROUP BY ALL),
lengths AS (SELECT aspect, sentiment, sqrt(sum(total * total)) AS length FROM sums GROUP BY ALL),
scored AS (SELECT aspect, sentiment, review_id, round(sum(share * total) / any_value(length), 6) AS score
           FROM said JOIN sums USING (aspect, sentiment, word) JOIN lengths USING (aspect, sentiment)
           WHERE n_words <= 30 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aspect, sentiment ORDER BY score DESC, review_id) AS place FROM scored)
SELECT aspect, sentiment, CAST(place AS INTEGER) AS review_rank, review_id,
       (SELECT max(review) FROM hotel_reviews h WHERE h.review_id = r.review_id) AS review, score
FROM ranked r WHERE place <= 3
"""
