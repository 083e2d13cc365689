"""Near-duplicate documents by SimHash, compared around the anchor points of a covering code.

A fingerprint has 64 bits.  Two stretches of 23 bits are each covered by the binary Golay
code: every 23-bit value lies within distance 3 of exactly one codeword.  The pairs of
codewords are the anchors.  A fingerprint's home is the nearest anchor, at distance R <= 6;
any fingerprint within the threshold T of it then lies within R + T of that anchor.  So each
distinct fingerprint is sent to every anchor within that radius, and is compared there with
the fingerprints whose home it is.  No pair within the threshold can be missed.

Copies share a fingerprint and are compared once.  Linked fingerprints are grouped by
connected components on Spark; no links or fingerprints reach the driver.

Null and empty texts have fingerprint zero and are linked like any other.  Texts shorter
than a shingle are one shingle.  Rows with a null doc_id take part but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import store
from reelvox.llm.components import connected_components

BITS, LENGTH, REACH = 23, 64, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included, as a signed 64-bit number."""
    tokens = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    if len(tokens) < shingle:
        tokens, shingle = [b" ".join(tokens)], 1
    n, digest, join = len(tokens) - shingle + 1, xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(LENGTH, np.int64)
    for at in range(0, n, CHUNK):
        part = tokens[at:at + CHUNK + shingle - 1]
        hashes = np.array([digest(join(s), 42) for s in zip(*(part[i:] for i in range(shingle)))], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the column _print."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.withColumn("_print", hashed(F.col("text").cast("binary")))


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values by the generator polynomial: zero for codewords alone."""
    values = values.copy()
    for bit in range(BITS - 1, 10, -1):
        values ^= ((values >> bit) & 1) * (GENERATOR << (bit - 11))
    return values


@cache
def _steps(threshold: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per extra distance e up to ``threshold``: for every syndrome, the flips of at most 3 + e bits to a codeword."""
    flips = np.array([sum(1 << b for b in c) for r in range(REACH + threshold + 1) for c in combinations(range(BITS), r)])
    weight = np.array([r for r in range(REACH + threshold + 1) for _ in combinations(range(BITS), r)])
    starts, lists = [], []
    for extra in range(threshold + 1):
        chosen = flips[weight <= REACH] if not extra else flips[weight == REACH + extra]
        order = np.argsort(_syndrome(chosen), kind="stable")
        lists.append(chosen[order])
        starts.append(np.searchsorted(_syndrome(chosen)[order], np.arange(2 ** 11 + 1)))
    return starts, lists


def _codewords(values: np.ndarray, extra: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``values`` and the codewords at exactly ``extra`` beyond the covering radius (0: within it)."""
    starts, lists = _steps(threshold)
    syndrome = _syndrome(values)
    first, count = starts[extra][syndrome], starts[extra][syndrome + 1] - starts[extra][syndrome]
    row = np.repeat(np.arange(len(values)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    # The 12 leading bits of a codeword identify it.
    return row, (values[row] ^ lists[extra][first[row] + nth]) >> 11


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, anchors within reach, and whether the anchor is the row's home."""
    low, high = (((prints.view(np.uint64) >> np.uint64(shift)) & np.uint64(2 ** BITS - 1)).astype(np.int64)
                 for shift in (0, BITS))
    rows, points, home = [], [], []
    for e in range(threshold + 1):
        row, left = _codewords(low, e, threshold)
        for f in range(threshold + 1 - e):
            pick, right = _codewords(high[row], f, threshold)
            rows.append(row[pick])
            points.append(left[pick] << 12 | right)
            home.append(np.full(len(pick), e == f == 0))
    return np.concatenate(rows), np.concatenate(points), np.concatenate(home)


def links(prints: DataFrame, threshold: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints in column _print at most ``threshold`` bits apart."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["_print"].to_numpy()
            for at in range(0, len(values), 2000):
                part = values[at:at + 2000]
                row, point, home = anchors(part, threshold)
                yield pd.DataFrame({"anchor": point.astype(np.int32), "value": part[row], "home": home})

    placed = prints.select("_print").distinct().mapInPandas(place, "anchor int, value long, home boolean")
    # A pair is found at the home of its smaller member alone. Both sides are plain shuffles,
    # which adaptive execution can split where many fingerprints share an anchor.
    at_home = placed.where("home").select("anchor", F.col("value").alias("a"))
    visiting = placed.select("anchor", F.col("value").alias("b"))
    # Placing makes dozens of rows of one, which Spark's size estimate does not know: without the
    # hint it would take a side for small and collect it to broadcast it.
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return at_home.hint("merge").join(visiting, "anchor").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """(doc_id, _print, _group): _group is the smallest doc_id reachable over links."""
    prints = store(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "_print"))
    firsts = prints.groupBy("_print").agg(F.min("doc_id").alias("_first"))
    parts = connected_components(links(prints, threshold))
    named = firsts.join(parts.withColumnRenamed("node", "_print"), "_print", "left")
    part = F.coalesce("component", "_print")
    groups = named.groupBy(part.alias("component")).agg(F.min("_first").alias("_group"))
    # Stored, so that the last join sees plain shuffles and can split a hot fingerprint.
    labels = store(named.select("_print", part.alias("component")).join(groups, "component").select("_print", "_group"))
    return prints.join(labels, "_print").select("doc_id", "_print", "_group")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """The row with the smallest doc_id of each group, exact repeats of it once.

    Rows that share a doc_id but not a text are told apart by a hash of the text.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, threshold)
    kept = groups.select(F.col("_group").alias("_kept")).distinct()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), key.alias("_key"))
    return rows.join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).select("_row.*")
