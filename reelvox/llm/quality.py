"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics come from one vectorised pass over a text's bytes, so whole texts of any length
are scored.  The trees are fitted in numpy on a bounded sample of labelled documents
(``max_labels``), flattened into arrays, and traversed for a whole batch at a time.

Null and empty texts have all statistics zero and get that point's score.  Rows that repeat
a doc_id are scored one by one.  Without any usable label every document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import words

STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "repeated_neighbour", "word_marks",
              "upper", "digits", "full_stops", "commas", "bars", "other_marks", "doubled_marks", "beyond_ascii",
              "lines", "distinct_lines")

_CLASS = {name: np.array([int(test(chr(i))) if i < 128 else 0 for i in range(256)]) for name, test in {
    "upper": str.isupper, "letters": str.isalpha, "digits": str.isdigit, "full_stops": ".?".__contains__,
    "commas": ",;:".__contains__, "bars": "|".__contains__, "lines": "\n".__contains__,
    "other_marks": lambda c: c.isprintable() and not c.isalnum() and c not in " .?,;:|",
}.items()}
_MARK = (_CLASS["other_marks"] + _CLASS["full_stops"] + _CLASS["commas"]).astype(bool)


def statistics(text: bytes | None) -> list[float]:
    """The values of ``STATISTICS`` for one UTF-8 text."""
    text = text or b""
    starts, ends, hashes = words(text)
    n = len(starts)
    if not n:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text, np.uint8)
    counts = np.bincount(data, minlength=256)
    of = {name: float(counts @ table) for name, table in _CLASS.items()}
    size = len(data)
    beyond = counts[128:].sum()
    each = np.unique(hashes, return_counts=True)[1]
    marks = _MARK[data]
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(n), (ends - starts).mean(), len(each) / n, each.max() / n,
        (hashes[1:] == hashes[:-1]).sum() / n, marks[ends - 1].sum() / n,
        of["upper"] / max(1.0, of["letters"]), of["digits"] / size, of["full_stops"] / n, of["commas"] / n,
        of["bars"] / n, of["other_marks"] / n, (marks[1:] & (data[1:] == data[:-1])).sum() / n, beyond / size,
        of["lines"] / n, len(set(lines)) / len(lines),
    ]


class Trees(NamedTuple):
    """Complete binary trees as arrays: node i of a level goes to 2i or 2i + 1 of the next."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); values above it go right
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, smoothing: float = 2.0) -> Trees:
    """Boost trees on the log loss, choosing splits from histograms of gradients per bin."""
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(width)], 1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total, inner, made = np.full(n, base), 2 ** depth - 1, []
    column = np.arange(width) * bins
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            place = ((node - first) * width * bins)[:, None] + column + binned
            shape = (nodes, width, bins)
            g, h = (np.bincount(place.ravel(), np.repeat(v, width), nodes * width * bins).reshape(shape).cumsum(2)
                    for v in (gradient, weight))
            gain = (g ** 2 / (h + smoothing) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smoothing)
                    - g[..., -1:] ** 2 / (h[..., -1:] + smoothing)).reshape(nodes, -1)
            best = gain.argmax(1)
            for k in range(nodes):
                j, cut = divmod(int(best[k]), bins)
                if gain[k, best[k]] > 1e-6 and cut < len(edges[j]):
                    feature[first + k], threshold[first + k] = j, edges[j][cut]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaves = node - inner
        g, h = (np.bincount(leaves, v, inner + 1) for v in (gradient, weight))
        leaf = rate * g / (h + smoothing)
        total += leaf[leaves]
        made.append((feature, threshold, leaf))
    return Trees(*(np.stack(part) for part in zip(*made)), base)


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Trees | None:
    """Fit on at most ``max_labels`` rows of ``labels`` (doc_id, quality), chosen by a hash of their id."""
    sample = (labels.select("doc_id", F.col("quality").cast("int").alias("_label"))
              .where("doc_id is not null and _label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_labels))
    columns = ", ".join(f"{s} double" for s in STATISTICS)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([statistics(t) for t in batch["text"]], columns=STATISTICS, dtype=float)
            yield rows.assign(label=batch["label"].to_numpy())

    # The sample has at most max_labels rows of two numbers, so it is safe to broadcast.
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = (known.select("text", F.col("_label").alias("label"))
            .mapInPandas(measure, f"{columns}, label int").toPandas())
    if not len(rows):
        return None
    rows = rows.sort_values(list(rows.columns))  # the order rows arrive in must not change the trees
    return fit_trees(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))


def score(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``docs`` with the column _score, the probability that a document is of good quality."""
    @F.pandas_udf("double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            if trees is None:
                yield pd.Series(np.full(len(batch), 0.5))
            else:
                x = np.array([statistics(t) for t in batch], float).reshape(-1, len(STATISTICS))
                yield pd.Series(trees.predict(x))

    return docs.withColumn("_score", rate(F.col("text").cast("binary")))


def keep_good(docs: DataFrame, trees: Trees | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, with their own columns only."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), "text")
    return score(rows, trees).where(F.col("_score") >= least).select("_row.*")
