"""Text layouts of the rating reports.

Means are shown with two decimals, rounded half up. ``format_string`` uses
Java's formatter, which rounds the shortest decimal form of the double half up,
so a mean of exactly 3.725 prints as 3.73.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c, when_null: str | None = None) -> Column:
    """The value with two decimals, half up; ``when_null`` (or null) for a null value."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.format_string("%.2f", col)
    if when_null is None:
        return F.when(col.isNotNull(), text)
    return F.when(col.isNotNull(), text).otherwise(F.lit(when_null))
