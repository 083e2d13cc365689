"""Parsing of raw text fields: stripping, ratings, genre tags, age groups, gender."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw field: every code point up to and
# including U+0020 (space), the same set as Java's String.trim.
EDGE_CHARS = "".join(chr(code) for code in range(0x21))

# A usable rating, after stripping: an optional sign, then digits with an
# optional fraction, or a fraction alone (4, 4.0, 4.50, .5).
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Special values that parse as doubles but are not finite ratings.
NOT_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"

# Upper bounds of the age groups, upper-inclusive, and their labels.
AGE_GROUPS = (("0-18", 18), ("18-35", 35), ("35-50", 50))
AGE_GROUP_OPEN = "50+"
AGE_GROUP_LABELS = ("0-18", "18-35", "35-50", "50+")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove code points up to U+0020 from both ends (null stays null)."""
    return F.btrim(_col(c), F.lit(EDGE_CHARS))


def has_visible_char(c) -> Column:
    """True when the text holds a character above U+0020; false for null."""
    return F.coalesce(_col(c).rlike(r"[^\x00-\x20]"), F.lit(False))


def rating_text(c="rating") -> Column:
    return strip_edges(c)


def is_valid_rating(c="rating") -> Column:
    """True when the stripped rating is a finite decimal number; false for null."""
    return F.coalesce(rating_text(c).rlike(DECIMAL_PATTERN), F.lit(False))


def rating_value(c="rating") -> Column:
    """The parsed rating, or null when the line is not valid."""
    t = rating_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def rating_problem(c="rating") -> Column:
    """Why a rating cannot be used: missing, not_finite or unparsable; null when valid."""
    t = rating_text(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit(None).cast("string"))
        .when(t.rlike(NOT_FINITE_PATTERN), F.lit("not_finite"))
        .otherwise(F.lit("unparsable"))
    )


def utc_date(c="ts") -> Column:
    """The UTC date of a time in seconds since 1970, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(c) / 86_400).cast("int"))


def age_group(c="age") -> Column:
    """Upper-inclusive age group label; null for a null age."""
    age = _col(c)
    expr = None
    for label, upper in AGE_GROUPS:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(age <= upper, F.lit(label))
    return expr.when(age > AGE_GROUPS[-1][1], F.lit(AGE_GROUP_OPEN))


def genre_tags(c="genres") -> Column:
    """The pipe-separated tags of a genre list, stripped, empty tags dropped.

    A tag listed twice stays twice; a null list gives an empty array.
    """
    tags = F.transform(F.split(F.coalesce(_col(c), F.lit("")), r"\|"), lambda t: strip_edges(t))
    return F.filter(tags, lambda t: t != "")


def movie_id_text(c="movie_id") -> Column:
    """The id as text, used where ties go to the id that sorts first as text."""
    return _col(c).cast("string")
