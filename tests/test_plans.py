"""Physical plans have the shape the scale design relies on."""

from reelvox import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tokens_use_a_broadcast_anti_join_and_no_python(spark):
    text = plan(jobs.review_tokens(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_one_queries_take_ordered_without_full_sort(spark):
    for query in (jobs.best_rated_item, jobs.top_positive_aspect, jobs.top_negative_aspect):
        assert "TakeOrderedAndProject" in plan(query(spark, data_dir("sf0.01")))


def test_top_words_limit_each_group_before_the_shuffle(spark):
    text = plan(jobs.top_related_words(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_rating_scans_read_only_needed_columns(spark):
    df = jobs.item_rating_summary(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,rating:string>" in text


def test_genre_means_aggregate_before_exploding(spark):
    text = plan(jobs.genre_rating_summary(spark, data_dir("sf0.01")))
    # Ratings are summed per movie before meeting the exploded genre bridge,
    # whose subtree reads only the catalogue.
    assert "HashAggregate(keys=[movie_id" in text
    generate_subtree = text[text.index("Generate"):]
    assert "ratings.parquet" not in generate_subtree and "movies.parquet" in generate_subtree


def test_no_cartesian_products(spark):
    for query in (jobs.tfidf_top_words_per_category, jobs.rating_by_gender, jobs.late_rating_lines,
                  jobs.rating_file_audit, jobs.movie_similarity, jobs.ratings_with_user_profile):
        text = plan(query(spark, data_dir("sf0.01")))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
