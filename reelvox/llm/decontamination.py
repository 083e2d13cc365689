"""Benchmark passages in documents: item-sized windows compared by SimHash, then exactly.

A document's window of as many words as a benchmark item is a leak if the weighted similarity
of their five-word shingles (shared occurrences over all occurrences) is at least 0.8.

Such a window shares most shingles with the item, so looking up every few words' shingle
finds it, and only windows aligned with a shared shingle, or off by up to ``slack`` words,
are built.  A window that would reach past an end of the text is moved inside it, and a text
shorter than the item is one window.  Their SimHashes are matched with those of the
items of the same size through blocks of bits: fingerprints within ``radius`` bits agree in
at least one of radius + 1 blocks.  What is within the radius is compared exactly.

Null, empty and short texts hold no leaks.  Items shorter than a shingle are ignored: their
few words are common speech.  Rows that share a doc_id are judged together.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import store
from reelvox.llm.licenses import split_words

BROADCAST_ROWS = 200_000


def _shingles(words: Column, size: int, step: int = 1) -> Column:
    """Hashes of the runs of ``size`` words that start at every ``step``-th word, in order."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step)), lambda i: F.xxhash64(
        F.slice(words, i, size)))).otherwise(F.array().cast("array<long>"))


def widest_step(fewest: int, threshold: float) -> int:
    """How far apart a document's shingles may be looked up without losing a window.

    A window of m shingles at the threshold t has at most m (1 - t) / (1 + t) that its item,
    of as many shingles or more, lacks.
    With more looked-up shingles than that in every window, at least one is shared.
    """
    missed = lambda m: int(m * (1 - threshold) / (1 + threshold) + 1e-9)
    fits = lambda step: all(m // step > missed(m) for m in range(fewest, fewest + 1000))
    return max([step for step in range(1, fewest + 1) if fits(step)], default=1)


def simhash(hashes: Column) -> Column:
    """64-bit SimHash: a bit is set if it is in more than half the hashes."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, bit: F.when(
        2 * ones(bit) > F.size(hashes), out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(out))


def _bits(fingerprint: Column, radius: int) -> list[Column]:
    """The bits of a fingerprint in radius + 1 blocks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [F.shiftright(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]


def _similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of two lists over all their occurrences."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small; leave the join to Spark if not."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8,
               radius: int = 19, slack: int = 2) -> DataFrame:
    """(doc_id, item_id, start, similarity): the best window per document and benchmark item."""
    items = store(
        benchmark.select("item_id", split_words(F.coalesce("text", F.lit(""))).alias("_words"))
        .select("item_id", F.size("_words").alias("n"), _shingles(F.col("_words"), shingle).alias("item_hashes"))
        .where("size(item_hashes) > 0").withColumn("item_print", simhash(F.col("item_hashes"))))
    posted = store(items.select("n", F.posexplode("item_hashes").alias("offset", "hash")).distinct())
    worded = docs.select("doc_id", split_words(F.coalesce("text", F.lit(""))).alias("_words"))
    fewest = items.agg(F.min(F.size("item_hashes"))).first()[0] or 1
    # A text shorter than the item can match with this share of the item's shingles.
    step = widest_step(ceil(threshold * fewest - 1e-9), threshold)
    # Where documents and items share a shingle, and the windows that this aligns.
    shared = worded.select("doc_id", F.posexplode(_shingles(F.col("_words"), shingle, step)).alias("nth", "hash"))
    aligned = shared.join(_small(posted), "hash").select("doc_id", "n", (F.col("nth") * step - F.col("offset")).alias("start")).distinct()
    near = F.sequence(F.col("start") - slack, F.col("start") + slack)
    starts = store(aligned.select("doc_id", "n", F.explode(near).alias("start"))
                   .groupBy("doc_id").agg(F.collect_set(F.struct("n", "start")).alias("_windows"))
                   .withColumnRenamed("doc_id", "_id"))
    inside = lambda w: F.struct(w["n"].alias("n"), F.greatest(
        F.lit(0), F.least(w["start"], F.size("_words") - w["n"])).alias("start"))
    enough = F.size("_words") - shingle + 1 >= threshold * (F.col("n") - shingle + 1) - 1e-9
    windows = store(
        worded.join(_small(starts), F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("doc_id", "_words", F.inline(F.array_distinct(F.transform("_windows", inside)))).where(enough)
        .select("doc_id", "n", "start", _shingles(F.slice("_words", F.col("start") + 1, F.col("n")), shingle).alias("hashes"))
        .withColumn("print", simhash(F.col("hashes"))))
    cut = lambda table, column: table.select("*", F.posexplode(F.array(*_bits(F.col(column), radius))).alias("block", "bits"))
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that agrees in several blocks counts in the first of them.
    first = F.coalesce(*[F.when(bits == 0, F.lit(i)) for i, bits in enumerate(_bits(apart, radius))])
    matched = (
        cut(windows, "print").join(_small(store(cut(items, "item_print"))), ["n", "block", "bits"])
        .where((F.bit_count(apart) <= radius) & (F.col("block") == first))
        .withColumn("similarity", _similarity(F.col("hashes"), F.col("item_hashes")))
        .where(F.col("similarity") >= threshold))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("place")))
    return matched.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("start"), "best.similarity")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("_leaked")).distinct()
    leaks = store(leaks)
    return docs.join(_small(leaks), docs["doc_id"].eqNullSafe(leaks["_leaked"]), "left_anti")
