"""Review text normalisation and word splitting.

Cleaning lower-cases with Unicode case mapping, then turns every run of ASCII
punctuation, ASCII digits and ASCII white space (space, tab, CR, LF, vertical
tab, form feed) into one space and strips the ends. Non-ASCII characters
(accents, the ellipsis, emoji, the no-break space) are letters as far as
cleaning is concerned and stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \p{Punct} is the ASCII punctuation class and \s the ASCII
# white-space class [ \t\n\x0B\f\r].
CLEAN_RUN_PATTERN = r"[\p{Punct}0-9\s]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present_text(c="review") -> Column:
    """Kept by the tokenising job: not null, not '' and not exactly one space."""
    t = _col(c)
    return t.isNotNull() & ~t.isin("", " ")


def clean_text(c="review") -> Column:
    """Lower-cased text with punctuation, digits and white-space runs as single spaces."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), CLEAN_RUN_PATTERN, " "))


def words(c) -> Column:
    """The words of an already cleaned text; an empty text gives an empty array."""
    return F.array_remove(F.split(_col(c), " "), "")
