"""Check captures against a dated list of blocked domains, as it stood when they were fetched.

The list is a history of entries that add or remove a domain. Per domain they become
validity intervals, and every capture is joined to the interval that holds at its fetch time.
An entry covers its domain and all subdomains.

At one instant, adding beats removing. Entries without a domain or time are ignored. A
capture without a readable host or a fetch time is not blocked. Exact repeats of a capture
give one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelvox.operators.joins import salted_join

# Scheme, optional user part, then the host; names over 253 characters are not hosts.
HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]{1,253})(?:[:/?#]|$)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, valid_from, valid_to) from entries of (domain, added, at); open ends are null."""
    per_domain = Window.partitionBy("domain").orderBy("valid_from")
    return (
        entries.select(F.lower(F.btrim("domain", F.lit(" ."))).alias("domain"), "added", F.col("at").alias("valid_from"))
        .where("domain != '' and valid_from is not null and added is not null")
        .groupBy("domain", "valid_from").agg(F.max("added").alias("added"))
        .withColumn("valid_to", F.lead("valid_from").over(per_domain))
        .where("added").drop("added")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures (capture_id, url, fetched_at) with blocked, and the most specific active entry."""
    keys = ["capture_id", "url", "fetched_at"]
    host = F.btrim(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("."))
    # a.b.c gives a.b.c, b.c and c; captures without a host keep one row with no domain.
    labels = F.split(F.col("_host"), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (captures.select(*keys).withColumn("_host", host)
             .withColumn("domain", F.explode_outer(parents)).drop("_host"))
    # A domain's intervals never overlap, so at most one holds at any fetch time.
    active = (
        salted_join(asked, validity_intervals(entries), "domain")
        .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
        .select(*keys, F.struct(F.length("domain").alias("size"), "domain", "valid_from").alias("entry"))
    )
    unlisted = captures.select(*keys, F.lit(None).cast(active.schema["entry"].dataType).alias("entry"))
    return (
        active.unionByName(unlisted).groupBy(*keys).agg(F.max("entry").alias("entry"))
        .select(*keys, F.col("entry").isNotNull().alias("blocked"),
                F.col("entry.domain").alias("entry_domain"), F.col("entry.valid_from").alias("listed_at"))
    )
