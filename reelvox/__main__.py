"""Run one analysis from the command line.

    python -m reelvox <analysis> <tables_dir> [--out PATH] [--show N] [--master URL]
    python -m reelvox rating-reports --movies PATH --users PATH --ratings PATH... --out DIR [--min-ratings N]
    python -m reelvox review-reports --reviews PATH --stopwords PATH --out DIR [--more-than N]

``tables_dir`` holds the input tables as ``<name>.parquet``. Without ``--out``
the first N result rows are printed; with it the result is written as parquet
(overwriting PATH). ``python -m reelvox --list`` lists the analyses. The last two
run the jobs on text files; see :mod:`reelvox.plans.text_jobs`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reelvox import jobs
from reelvox.plans import text_jobs
from reelvox.session import build_session


def analyses() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def text_job(name: str, argv: list[str]) -> None:
    """Run ``rating-reports`` or ``review-reports``."""
    parser = argparse.ArgumentParser(prog=f"reelvox {name}")
    paths = ("movies", "users") if name == "rating-reports" else ("reviews", "stopwords")
    for path in (*paths, "out"):
        parser.add_argument(f"--{path}", required=True)
    if name == "rating-reports":
        parser.add_argument("--ratings", required=True, nargs="+", help="rating files, or one folder of them")
        parser.add_argument("--min-ratings", type=int, default=5, help="ratings that the best movie must have")
    else:
        parser.add_argument("--more-than", type=int, default=500, help="occurrences that a frequent word exceeds")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    if name == "rating-reports":
        result = text_jobs.rating_reports(spark, args.movies, args.users, args.ratings, args.out, args.min_ratings)
    else:
        result = text_jobs.review_reports(spark, args.reviews, args.stopwords, args.out, args.more_than)
    result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("rating-reports", "review-reports"):
        return text_job(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="reelvox", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = analyses()
    if args.list or not args.analysis:
        print("\n".join(sorted(known)))
        return
    if args.analysis not in known or not args.tables_dir:
        parser.error(f"unknown analysis or missing tables_dir; known: {', '.join(sorted(known))}")
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    result = known[args.analysis](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
