"""Rating files that are loaded again. All lines are made up for the tests."""

import os
import tempfile

from reelvox.plans import reports
from reelvox.sources.tables import RATINGS


def test_files_sent_again_replace_their_earlier_lines(spark):
    out = tempfile.mkdtemp(prefix="reelvox-test-")
    table = lambda *rows: spark.createDataFrame(list(rows), RATINGS)
    good, same, bad = (1, 7, "4.0", 5, "a=1 ä"), (1, 7, " 4", 5, "a=1 ä"), (2, 7, "oops", 5, "a=1 ä")
    other = (3, 8, "2.5", None, "b")

    def state():
        kept, aside = reports.ingested_ratings(spark, out), reports.quarantined_ratings(spark, out)
        assert kept.columns == ["user_id", "movie_id", "rating", "ts", "file"]
        return sorted(map(tuple, kept.collect()), key=str), sorted((r.user_id, r.raw_rating, r.reason, r.file) for r in aside.collect())

    loaded = (1, 7, 4.0, 5, "a=1 ä")
    kept_b = (3, 8, 2.5, None, "b")
    reports.ingest_rating_files(spark, table(good, same, bad, other), out)
    assert state() == ([loaded, loaded, kept_b], [(2, "oops", "unparsable", "a=1 ä")])
    reports.ingest_rating_files(spark, table(good, same, bad), out)  # once more
    assert state() == ([loaded, loaded, kept_b], [(2, "oops", "unparsable", "a=1 ä")])
    reports.ingest_rating_files(spark, table(good, (2, 7, "3", 5, "a=1 ä")), out)  # corrected
    assert state() == ([loaded, (2, 7, 3.0, 5, "a=1 ä"), kept_b], [])
    reports.ingest_rating_files(spark, table(bad), out)  # without a valid line
    assert state() == ([kept_b], [(2, "oops", "unparsable", "a=1 ä")])
    # A run that stopped before it listed its files.
    table(good).selectExpr("user_id", "movie_id", "4.0D rating", "ts", "file").write.partitionBy("file").parquet(
        os.path.join(out, "ratings", "load=99999999999999999999-stopped"))
    assert state() == ([kept_b], [(2, "oops", "unparsable", "a=1 ä")])
