"""The command-line runner."""

import os
import tempfile

from reelvox.__main__ import analyses, main
from tests.conftest import data_dir


def test_lists_every_analysis(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "item_rating_summary" in listed and "review_tokens" in listed
    assert set(listed) == set(analyses())


def test_writes_an_analysis_as_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="reelvox-test-"), "genres")
    main(["genre_rating_summary", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["genre", "avg_rating", "n_ratings"] and written.count() > 0
