"""Hotel-review text analytics: cleaning, tokens and word, review and aspect statistics.

Tokens are produced by a narrow pipeline (filter, clean, split, explode and a
broadcast anti-join with the fixed stop-word list), so raw tokens are never
shuffled. Every statistic aggregates tokens first, with a map-side partial
aggregate, and ranks only the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelvox.functions.text import clean_text, is_present_text, words
from reelvox.functions.values import has_visible_char, utc_date
from reelvox.operators.joins import remove_stopwords
from reelvox.operators.ranking import top_k_per_group, top_one

LABELS = ("review_id", "category", "aspect", "sentiment")
POLAR_SENTIMENTS = ("positive", "negative")
KNOWN_SENTIMENTS = ("positive", "negative", "neutral")


# --- row filters and cleaning ------------------------------------------------

def nonempty_reviews(reviews: DataFrame) -> DataFrame:
    """Opinions whose text is not null, not '' and not exactly one space."""
    return reviews.filter(is_present_text("review"))


def nonblank_reviews(reviews: DataFrame) -> DataFrame:
    """Opinions whose text has a character above U+0020."""
    return reviews.filter(has_visible_char("review"))


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Each kept opinion with its cleaned text."""
    return nonempty_reviews(reviews).select(
        "review_id", clean_text("review").alias("clean_review"), "category", "aspect", "sentiment")


def raw_review_tokens(reviews: DataFrame) -> DataFrame:
    """One row per word of each cleaned review with its 1-based position; no stop-word removal."""
    cleaned = clean_review_text(reviews)
    return cleaned.select(
        "review_id", F.posexplode(words("clean_review")).alias("pos", "word"),
        "category", "aspect", "sentiment",
    ).select("review_id", (F.col("pos") + 1).cast("int").alias("position"), "word",
             "category", "aspect", "sentiment")


def review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per remaining word occurrence after stop-word removal, labels copied."""
    exploded = clean_review_text(reviews).select(
        "review_id", F.explode(words("clean_review")).alias("word"), "category", "aspect", "sentiment")
    return remove_stopwords(exploded, stopwords).select(
        "review_id", "word", "category", "aspect", "sentiment")


# --- statistics over tokens ------------------------------------------------------

def _counted(tokens: DataFrame) -> DataFrame:
    """Tokens that take part in counts: those with a review id."""
    return tokens.filter(F.col("review_id").isNotNull())


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Tokens with a review id per word."""
    return _counted(tokens).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def frequent_words(tokens: DataFrame, more_than: int = 500) -> DataFrame:
    """Words with strictly more than ``more_than`` counted tokens."""
    return word_frequencies(tokens).filter(F.col("frequency") > more_than)


def reviews_per_label(tokens: DataFrame, label: str) -> DataFrame:
    """Distinct non-null review ids among the tokens of each label value (null kept)."""
    return tokens.groupBy(label).agg(F.count_distinct("review_id").alias("n_reviews"))


def reviews_per_category(tokens: DataFrame) -> DataFrame:
    return reviews_per_label(tokens, "category")


def reviews_per_aspect(tokens: DataFrame) -> DataFrame:
    return reviews_per_label(tokens, "aspect")


def _sentiment_is(value: str) -> Column:
    return F.lower(F.col("sentiment")) == value


def category_word_scores(tokens: DataFrame, sentiment: str | None = None) -> DataFrame:
    """Counted tokens per (category, word), optionally only of one lower-cased sentiment."""
    counted = _counted(tokens)
    if sentiment is not None:
        counted = counted.filter(_sentiment_is(sentiment))
    return counted.groupBy("category", "word").agg(F.count(F.lit(1)).alias("score"))


def top_words_per_category(tokens: DataFrame, sentiment: str | None = None, k: int = 5) -> DataFrame:
    """Per category, the k words with the highest score, ties by word in binary order."""
    ranked = top_k_per_group(category_word_scores(tokens, sentiment), ["category"],
                             [F.col("score").desc(), F.col("word").asc()], k, rank="word_rank")
    return ranked.select("category", "word", "score", F.col("word_rank").cast("int").alias("word_rank"))


def top_positive_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    return top_words_per_category(tokens, "positive", k)


def top_negative_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    return top_words_per_category(tokens, "negative", k)


def top_related_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    return top_words_per_category(tokens, None, k)


def vocabulary_per_category(tokens: DataFrame) -> DataFrame:
    """Tokens, distinct words and distinct reviews per category (counted tokens only)."""
    counted = _counted(tokens)
    per_word = (counted.groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("category").agg(F.sum("n").alias("n_tokens"), F.count("word").alias("n_words")))
    per_review = (counted.select(F.col("category").alias("_category"), "review_id").distinct()
                  .groupBy("_category").agg(F.count("review_id").alias("n_reviews")))
    return (per_word.join(per_review, F.col("category").eqNullSafe(F.col("_category")))
            .select("category", "n_tokens", "n_words", "n_reviews"))


def tfidf_top_words_per_category(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the k words with the highest tf * ln(N / df), zero scores left out.

    tf counts the category's tokens of the word, df the categories using the
    word and N the categories with tokens. N enters as a scalar subquery,
    evaluated once and passed to every task as a constant.
    """
    tf = (_counted(tokens).filter(F.col("category").isNotNull())
          .groupBy("category", "word").agg(F.count(F.lit(1)).alias("tf")))
    df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_categories = tf.select(F.count_distinct("category")).scalar()
    scored = (tf.join(df_, "word")
              .withColumn("score", F.col("tf") * F.log(n_categories / F.col("df")))
              .filter(F.col("score") > 0))
    ranked = top_k_per_group(scored, ["category"],
                             [F.col("score").desc(), F.col("tf").desc(), F.col("word").asc()], k,
                             rank="word_rank")
    return ranked.select("category", F.col("word_rank").cast("int").alias("word_rank"), "word", "tf",
                         "score")


def word_polarity_scores(tokens: DataFrame, min_count: int = 20) -> DataFrame:
    """How far each frequent word leans positive (+1) or negative (-1)."""
    counted = _counted(tokens)
    per_word = counted.groupBy("word").agg(
        F.count(F.when(_sentiment_is("positive"), 1)).alias("n_pos"),
        F.count(F.when(_sentiment_is("negative"), 1)).alias("n_neg"))
    polar = F.col("n_pos") + F.col("n_neg")
    return (per_word.filter(polar >= min_count)
            .withColumn("polarity", (F.col("n_pos") - F.col("n_neg")) / polar))


# --- statistics over raw opinions ------------------------------------------------

def _analysable(reviews: DataFrame) -> DataFrame:
    """Opinions whose text is not null and not blank; aspect and sentiment lower-cased."""
    return (nonblank_reviews(reviews)
            .select(F.lower("aspect").alias("aspect"), F.lower("sentiment").alias("sentiment")))


def aspect_opinion_counts(reviews: DataFrame, sentiment: str) -> DataFrame:
    """Rows per lower-cased aspect whose lower-cased sentiment is exactly ``sentiment``."""
    return (_analysable(reviews).filter(F.col("sentiment") == sentiment)
            .filter(F.col("aspect").isNotNull())
            .groupBy("aspect").agg(F.count("aspect").alias("n_opinions")))


def top_aspect(reviews: DataFrame, sentiment: str) -> DataFrame:
    """The aspect with the most opinions of ``sentiment``; ties to the first in binary order."""
    return top_one(aspect_opinion_counts(reviews, sentiment),
                   [F.col("n_opinions").desc(), F.col("aspect").asc()])


def top_positive_aspect(reviews: DataFrame) -> DataFrame:
    return top_aspect(reviews, "positive")


def top_negative_aspect(reviews: DataFrame) -> DataFrame:
    return top_aspect(reviews, "negative")


def sentiment_share_by_aspect(reviews: DataFrame) -> DataFrame:
    """Per lower-cased aspect: opinions per sentiment and the positive share of polar ones."""
    s = F.col("sentiment")
    counts = (_analysable(reviews).filter(F.col("aspect").isNotNull()).groupBy("aspect").agg(
        F.count(F.when(s == "positive", 1)).alias("n_positive"),
        F.count(F.when(s == "negative", 1)).alias("n_negative"),
        F.count(F.when(s == "neutral", 1)).alias("n_neutral"),
        F.count(F.when(s.isNull() | ~s.isin(*KNOWN_SENTIMENTS), 1)).alias("n_other")))
    polar = F.col("n_positive") + F.col("n_negative")
    return counts.withColumn("positive_share",
                             F.when(polar > 0, F.col("n_positive") / polar).cast("double"))


def category_aspect_matrix(reviews: DataFrame) -> DataFrame:
    """Opinion rows and distinct reviews for every (category, aspect) pair that occurs."""
    return (reviews.groupBy("category", "aspect")
            .agg(F.count(F.lit(1)).alias("n_opinions"), F.count_distinct("review_id").alias("n_reviews")))


def review_label_quarantine(reviews: DataFrame) -> DataFrame:
    """Opinion rows that cannot be attributed or analysed, with the first failed check."""
    reason = (F.when(F.col("review_id").isNull(), "missing_id")
              .when(~has_visible_char("review"), "blank_text")
              .when(F.col("category").isNull() | F.col("aspect").isNull(), "missing_category")
              .when(F.lower("sentiment").isNull() | ~F.lower("sentiment").isin(*KNOWN_SENTIMENTS),
                    "unknown_sentiment"))
    return (reviews.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("review_id", "review", "category", "aspect", "sentiment", "reason"))


def review_length_by_category(reviews: DataFrame) -> DataFrame:
    """Review length in words per category, each (review, category) pair once.

    Length counts the words of the cleaned text before stop-word removal. A
    pair that carries several different texts takes its longest one.
    """
    lengths = (nonempty_reviews(reviews).filter(F.col("review_id").isNotNull())
               .select("review_id", "category", F.size(words(clean_text("review"))).alias("n_words")))
    per_pair = lengths.groupBy("review_id", "category").agg(F.max("n_words").alias("n_words"))
    return (per_pair.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("n_words").alias("avg_words"),
                 F.max("n_words").cast("long").alias("max_words")))


def duplicate_opinion_rows(reviews: DataFrame) -> DataFrame:
    """Groups of rows equal in all five columns (null equal to null) with more than one row."""
    return (reviews.groupBy("review_id", "review", "category", "aspect", "sentiment")
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


# --- approximate statistics ----------------------------------------------------------

def approx_distinct_reviews_per_category(tokens: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct review ids per category, from 2^``precision`` counters at most.

    The sketch is merged map-side, so no (category, review_id) pair is shuffled.
    """
    return tokens.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("review_id", precision)).cast("double").alias("n_reviews_approx"))


def approx_frequent_words(tokens: DataFrame, more_than: int = 500) -> DataFrame:
    """Words above the frequency threshold with their estimated frequency.

    Word counts combine on the map side into one (word, partial count) row per
    word and partition, as cheap as merging a sketch, so the estimate used here
    is the exact count.
    """
    return (word_frequencies(tokens).filter(F.col("frequency") > more_than)
            .select("word", F.col("frequency").cast("double").alias("frequency_approx")))


def aspect_sentiment_by_category(reviews: DataFrame) -> DataFrame:
    """Per stored category and lower-cased aspect: opinions per lower-cased sentiment.

    Over opinions with visible text and an aspect; a null category is its own
    group. n_other counts every sentiment other than the three known ones.
    """
    s = F.lower("sentiment")
    rows = nonblank_reviews(reviews).filter(F.col("aspect").isNotNull())
    return rows.groupBy("category", F.lower("aspect").alias("aspect")).agg(
        F.count(F.when(s == "positive", 1)).alias("n_positive"),
        F.count(F.when(s == "negative", 1)).alias("n_negative"),
        F.count(F.when(s == "neutral", 1)).alias("n_neutral"),
        F.count(F.when(s.isNull() | ~s.isin(*KNOWN_SENTIMENTS), 1)).alias("n_other"))


def two_syllable_words(reviews: DataFrame, min_count: int = 20) -> DataFrame:
    """Neighbouring words of a text that stand together at least ``min_count`` times, with their association.

    The score is the logarithm of how much more often they do so than chance
    would have it. Counted over rows with a review id, before stop-word removal.
    Only counts are shuffled, never the words of a text.
    """
    texts = _counted(clean_review_text(reviews)).select(words("clean_review").alias("words"))
    single = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    following = F.transform(F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                            lambda word, i: F.struct(F.get("words", i).alias("first_word"), word.alias("second_word")))
    pairs = (texts.select(F.explode(following).alias("pair")).groupBy("pair.first_word", "pair.second_word")
             .agg(F.count(F.lit(1)).alias("n_pairs")).filter(F.col("n_pairs") >= min_count))
    total = single.select(F.sum("n")).scalar()
    first = single.select(F.col("word").alias("first_word"), F.col("n").alias("n_first"))
    second = single.select(F.col("word").alias("second_word"), F.col("n").alias("n_second"))
    chance = F.col("n_first").cast("double") * F.col("n_second") / total
    return (pairs.join(first, "first_word").join(second, "second_word")
            .select("first_word", "second_word", "n_pairs", F.log(F.col("n_pairs") / chance).alias("score")))


def opinions_per_review(reviews: DataFrame) -> DataFrame:
    """(review_id, aspect, n_opinions, n_positive, n_negative) over visible texts, labels in lower case."""
    return (nonblank_reviews(reviews).filter(F.col("aspect").isNotNull() & F.col("review_id").isNotNull())
            .groupBy("review_id", F.lower("aspect").alias("aspect"))
            .agg(F.count(F.lit(1)).alias("n_opinions"), F.count(F.when(_sentiment_is("positive"), 1)).alias("n_positive"),
                 F.count(F.when(_sentiment_is("negative"), 1)).alias("n_negative")))


def aspect_sentiment_trend(reviews: DataFrame, posts: DataFrame) -> DataFrame:
    """Positive share of polar opinions per aspect and month of first posting, and its change from the month before.

    The change is null where the calendar month before has no polar opinion.
    """
    posted = (posts.groupBy("review_id").agg(F.min("posted_at").alias("posted_at"))
              .select("review_id", F.trunc(utc_date("posted_at"), "month").alias("first")))
    monthly = (opinions_per_review(reviews).join(posted.filter(F.col("first").isNotNull()), "review_id").groupBy("aspect", "first")
               .agg(F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative"))
               .filter(F.col("n_positive") + F.col("n_negative") > 0)
               .withColumn("positive_share", F.col("n_positive") / (F.col("n_positive") + F.col("n_negative"))))
    before = Window.partitionBy("aspect").orderBy("first")
    change = F.when(F.lag("first").over(before) == F.add_months("first", -1),
                    F.col("positive_share") - F.lag("positive_share").over(before))
    return monthly.select("aspect", F.date_format("first", "yyyy-MM").alias("month"), "n_positive", "n_negative",
                          "positive_share", change.alias("share_change"))


def review_sentiment_consistency(reviews: DataFrame) -> DataFrame:
    """Whether each review's opinions disagree, per category it has, and the category's share of such reviews.

    A review disagrees when it holds a positive and a negative opinion, in whatever categories.
    """
    per_category = (nonblank_reviews(reviews).filter(F.col("review_id").isNotNull()).groupBy("review_id", "category")
                    .agg(F.max(F.coalesce(_sentiment_is("positive"), F.lit(False))).alias("praises"),
                         F.max(F.coalesce(_sentiment_is("negative"), F.lit(False))).alias("blames")))
    # A review has at most one row per category here, so its window stays small.
    whole = Window.partitionBy("review_id")
    judged = per_category.select("review_id", "category", (F.max("praises").over(whole) & F.max("blames").over(whole)).alias("disagrees"))
    shares = judged.groupBy(F.col("category").alias("_category")).agg(
        F.avg(F.col("disagrees").cast("int")).alias("category_share"))
    return judged.join(shares, F.col("category").eqNullSafe(F.col("_category"))).drop("_category")
