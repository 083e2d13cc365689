"""Readers and writers for the line-oriented text formats the rating and review jobs exchange.

Formats, one record per line, no header:

* catalogue   ``movie_id, title, genres``            split at the first two commas only
* ratings     ``user_id, movie_id, rating, ts``      split at every comma, four fields used
* users       ``user_id, gender, age, occupation, zip``  split at every comma, age typed
* reviews     ``id;review;category;aspect;sentiment``    split at every ';', no quoting
* stop words  one entry per line, used exactly as written
* tokens      ``review_id,word,category,aspect,sentiment`` as quoted CSV that keeps
  white space, empty text and nulls apart
* reports     ``key<TAB>value``

Fields of the comma formats are stripped of code points up to U+0020 (CR
included), as the rating jobs do. Reading is ``spark.read.text``, whose default
line separator accepts LF, CR LF and CR, and which splits large files across
tasks. Writers never coalesce to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelvox.functions.values import strip_edges

CRLF = "\r\n"

TOKEN_TEXT_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

TOKEN_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

# Options that make the CSV writer and reader keep values exactly: no trimming,
# an unquoted empty field for null, '""' for empty text, quotes doubled inside
# quoted values. The reader turns every field equal to nullValue into null, so
# it maps a quoted empty field to a NUL sentinel instead, which
# ``_restore_empty`` turns back into empty text (only a value that is exactly
# one NUL character would not survive).
EXACT_CSV = {
    "sep": ",",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
_EMPTY_SENTINEL = "\u0000"
EXACT_CSV_READ = {**EXACT_CSV, "emptyValue": _EMPTY_SENTINEL}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def read_exact_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headerless CSV written with ``EXACT_CSV``, read back with nulls and empty text apart."""
    return _restore_empty(spark.read.schema(schema).options(**EXACT_CSV_READ).csv(path))


def _joined(df: DataFrame, columns: list[str], sep: str) -> DataFrame:
    """One text line per row: the columns as text, null as empty, joined by ``sep``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def _fields(value: str, pattern: str, limit: int = -1):
    return F.split(F.col(value), pattern, limit)


# --- catalogue ---------------------------------------------------------------------

def write_movie_lines(movies: DataFrame, path: str, mode: str = "overwrite") -> None:
    _joined(movies, ["movie_id", "title", "genres"], ", ").write.mode(mode).text(path, lineSep=CRLF)


def read_movie_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue lines split at their first two commas; further commas stay in genres."""
    parts = _fields("value", ",", 3)
    return spark.read.text(path).select(
        *[strip_edges(F.get(parts, i)).alias(name)
          for i, name in enumerate(["movie_id", "title", "genres"])])


# --- rating files ------------------------------------------------------------------------

def write_rating_files(ratings: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Rating lines grouped by their source file, one folder per file name below ``root``."""
    lines = ratings.select(
        F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                            for c in ["user_id", "movie_id", "rating", "ts"]]).alias("value"),
        "file")
    lines.write.mode(mode).partitionBy("file").text(root, lineSep=CRLF)


def read_rating_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """All rating files in ``root`` as one table of text fields plus the source file name.

    ``root`` is a folder of plain files, one or several such files, or a folder
    written by ``write_rating_files``.
    Each line is split at every comma and the first four fields are used, so a
    rating written as '4,5' reads as rating '4' and ts '5'.
    """
    raw = spark.read.text(root)
    if "file" in raw.columns:  # named by folders; read again so that the names stay text
        raw = spark.read.schema("value STRING, file STRING").text(root)
    else:
        # The name comes URL-encoded, but for plus signs.
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        raw = raw.select("value", name.alias("file"))
    parts = _fields("value", ",")
    return raw.select(
        *[F.coalesce(strip_edges(F.get(parts, i)), F.lit("")).alias(name)
          for i, name in enumerate(["user_id", "movie_id", "rating", "ts"])],
        "file")


# --- users ---------------------------------------------------------------------------------

def write_user_lines(users: DataFrame, path: str, mode: str = "overwrite") -> None:
    _joined(users, ["user_id", "gender", "age", "occupation", "zip"], ", ").write.mode(mode).text(
        path, lineSep=CRLF)


def read_user_lines(spark: SparkSession, path: str, any_age: bool = False) -> DataFrame:
    """User lines with a typed age.

    Lines whose age is empty or not an integer are dropped, or kept with a null age for ``any_age``.
    """
    parts = _fields("value", ",")
    fields = spark.read.text(path).select(
        *[strip_edges(F.get(parts, i)).alias(name)
          for i, name in enumerate(["user_id", "gender", "age_text", "occupation", "zip"])])
    age = F.when(F.col("age_text").rlike(r"^[+-]?[0-9]+$"), F.col("age_text").try_cast("int"))
    return (fields.withColumn("age", age).filter(F.lit(any_age) | F.col("age").isNotNull())
            .select("user_id", "gender", "age", "occupation", "zip"))


# --- reviews -----------------------------------------------------------------------------

def write_review_lines(reviews: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Semicolon-separated opinion lines; CR and LF inside the review become spaces."""
    flat = reviews.withColumn("review", F.regexp_replace("review", "[\r\n]", " "))
    _joined(flat, ["review_id", "review", "category", "aspect", "sentiment"], ";").write.mode(
        mode).text(path)


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Opinion lines split at every ';'; five fields, empty or missing ones null, no stripping."""
    parts = _fields("value", ";")
    return spark.read.text(path).select(
        *[F.nullif(F.get(parts, i), F.lit("")).alias(name)
          for i, name in enumerate(["id", "review", "category", "aspect", "sentiment"])])


# --- stop words ----------------------------------------------------------------------------

def write_stopword_lines(stopwords: DataFrame, path: str, mode: str = "overwrite") -> None:
    stopwords.select(F.col("word").alias("value")).write.mode(mode).text(path, lineSep="\n")


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """One entry per line, exactly as written: no trimming, case folding or splitting."""
    return spark.read.text(path).select(F.col("value").alias("word"))


# --- token table -------------------------------------------------------------------------

def write_tokens(tokens: DataFrame, path: str, mode: str = "overwrite") -> None:
    (tokens.select(F.col("review_id").cast("string").alias("review_id"), "word", "category",
                   "aspect", "sentiment")
     .write.mode(mode).options(**EXACT_CSV).csv(path))


def read_tokens(spark: SparkSession, path: str, typed: bool = False) -> DataFrame:
    """The stored token table; ``typed`` reads review_id as a 64-bit integer."""
    return read_exact_csv(spark, path, TOKEN_SCHEMA if typed else TOKEN_TEXT_SCHEMA)


# --- reports -------------------------------------------------------------------------------

def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """``key<TAB>value`` lines from a (key, value) table."""
    report.select(F.concat(F.coalesce("key", F.lit("")), F.lit("\t"),
                           F.coalesce("value", F.lit(""))).alias("value")).write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) rows of a report; the value is what follows the last tab."""
    line = F.col("value")
    return spark.read.text(path).select(
        F.regexp_extract(line, r"^(.*)\t([^\t]*)$", 1).alias("key"),
        F.regexp_extract(line, r"^(.*)\t([^\t]*)$", 2).alias("value"))


def write_key_counts(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless ``key,count`` lines (null keys as empty fields)."""
    counts.write.mode(mode).options(**EXACT_CSV).csv(path)


# --- typing text tables for the analyses --------------------------------------------------

def _id(c: str):
    text = F.col(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def as_ratings_table(lines: DataFrame) -> DataFrame:
    """Rating-file rows (all text) in the ``ratings`` table schema.

    Ids and ts become 64-bit integers (null when not an integer); the rating
    stays text, so the analyses apply their own validity rule to it.
    """
    return lines.select(_id("user_id").alias("user_id"), _id("movie_id").alias("movie_id"),
                        F.col("rating"), _id("ts").alias("ts"), F.col("file"))


def as_movies_table(lines: DataFrame) -> DataFrame:
    """Catalogue-line rows in the ``movies`` table schema."""
    return lines.select(_id("movie_id").alias("movie_id"), "title", "genres")


def as_users_table(lines: DataFrame) -> DataFrame:
    """User-line rows in the ``users`` table schema."""
    return lines.select(_id("user_id").alias("user_id"), "gender", "age", "occupation", "zip")


def as_reviews_table(lines: DataFrame) -> DataFrame:
    """Review-line rows in the ``hotel_reviews`` table schema."""
    return lines.select(_id("id").alias("review_id"), "review", "category", "aspect", "sentiment")
