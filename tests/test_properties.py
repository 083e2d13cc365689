"""Properties: partitioning does not change results, reruns do not duplicate output."""

import os
import tempfile

from pyspark.sql import functions as F

from reelvox.plans import ratings as R
from reelvox.plans import reports as P
from reelvox.plans import reviews as V
from reelvox.sources.tables import Tables
from tests.conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_ignore_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    ratings = t.ratings
    for reshaped in (ratings.repartition(1), ratings.repartition(7, "file"), ratings.repartition(5)):
        assert _same(R.item_rating_summary(ratings, t.movies), R.item_rating_summary(reshaped, t.movies))
        assert _same(R.genre_rating_summary(ratings, t.movies), R.genre_rating_summary(reshaped, t.movies))
    reviews = t.hotel_reviews
    assert _same(V.review_tokens(reviews, t.stopwords),
                 V.review_tokens(reviews.repartition(3), t.stopwords.repartition(2)))


def test_counts_sum_to_valid_lines(spark):
    t = Tables(spark, data_dir("odd"))
    total = R.item_rating_summary(t.ratings, t.movies).agg(F.sum("n_ratings")).first()[0]
    assert total == R.valid_ratings(t.ratings).count()
    histogram = R.rating_histogram_per_movie(t.ratings).agg(F.sum("n")).first()[0]
    assert histogram == total


def test_ingest_reruns_keep_each_file_once(spark):
    t = Tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="reelvox-test-")
    first = P.ingest_rating_files(spark, t.ratings, out).count()
    # Reload one file again, then everything again: nothing may double.
    one_file = t.ratings.filter(F.col("file") == t.ratings.agg(F.min("file")).first()[0])
    P.ingest_rating_files(spark, one_file, out)
    again = P.ingest_rating_files(spark, t.ratings, out)
    assert first == again.count() == R.valid_ratings(t.ratings).count()
    quarantine = P.quarantined_ratings(spark, out)
    assert quarantine.count() + first == t.ratings.count()


def test_report_rerun_gives_the_same_rows(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="reelvox-test-"), "report")
    lines = P.genre_rating_lines(t.ratings, t.movies)
    first = [tuple(r) for r in P.write_and_reload_report(spark, lines, out).collect()]
    second = [tuple(r) for r in P.write_and_reload_report(spark, lines, out).collect()]
    assert sorted(first) == sorted(second) and len(first) == lines.count()


def test_repeated_stopwords_change_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    once = V.review_tokens(t.hotel_reviews, t.stopwords.distinct())
    thrice = V.review_tokens(t.hotel_reviews, t.stopwords.unionByName(t.stopwords).unionByName(t.stopwords))
    assert _same(once, thrice)
