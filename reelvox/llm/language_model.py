"""Score documents by masked pseudo-likelihood with a bidirectional window network.

The network predicts every word from the two words before and the two after it.  Words of
similar frequency form classes of about equal mass; the network predicts the class, and the
word's own frequency in the corpus decides within the class, whatever its neighbours.  A
document's score is the sum of the logarithms of these conditional probabilities.

Counts and training cover every word of every document.  Each partition trains its own copy
of the network from a common start, and the copies are averaged, weighted by words.  The
vocabulary stays in a Spark table that grows with the corpus, told apart by 64-bit hashes;
chunks of documents are joined with the part of it that they use.

Null and empty texts have no words, a sum of 0 and no mean.  Rows that repeat a doc_id are
scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import store, store_table, words

CLASSES, HIDDEN = 64, 16
CHUNK_CHARS = 8 << 20
AROUND = (-2, -1, 1, 2)
STEP = 4096


class Network(NamedTuple):
    context: np.ndarray  # (places, classes and the edge of a text, hidden)
    bias: np.ndarray
    output: np.ndarray  # (hidden, classes)
    prior: np.ndarray


def new_network(sizes: np.ndarray) -> Network:
    """A network that expects each class by its share of the words, whatever stands around."""
    draw = np.random.default_rng(0)
    return Network(draw.normal(0, 0.3, (len(AROUND), CLASSES + 1, HIDDEN)).astype(np.float32),
                   np.zeros(HIDDEN, np.float32), draw.normal(0, 0.3, (HIDDEN, CLASSES)).astype(np.float32),
                   np.log((sizes + 1) / (sizes.sum() + CLASSES)).astype(np.float32))


def word_hashes(text: bytes | None) -> np.ndarray:
    return words((text or b"").lower())[2].view(np.int64)


def vocabulary(found: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(word, class, within) from (word, n), and the sizes of the classes.

    ``within`` is the logarithm of the word's share of its class.
    """
    counts = store(found.groupBy("word").agg(F.sum("n").alias("n")))
    # Words in order of frequency fill the classes; equally frequent ones are spread by their hash.
    # There are far fewer different counts than words: at most the root of twice the corpus size.
    steps = counts.groupBy("n").agg((F.count("*") * F.col("n")).alias("mass")).toPandas().sort_values("n", ascending=False)
    steps["start"] = steps["mass"].cumsum() - steps["mass"]
    total = int(steps["mass"].sum())
    steps = found.sparkSession.createDataFrame(steps.astype("int64"), "n long, mass long, start long")
    share = F.pmod("word", F.lit(1 << 30)) / (1 << 30)
    place = F.floor((F.col("start") + F.col("mass") * share) * CLASSES / max(total, 1))
    placed = counts.join(F.broadcast(steps), "n").select("word", "n", F.least(place, F.lit(CLASSES - 1)).cast("int").alias("class"))
    rows = placed.groupBy("class").agg(F.sum("n").alias("size")).toPandas()
    sizes = np.zeros(CLASSES)
    sizes[rows["class"].to_numpy(int)] = rows["size"]
    size = F.get(F.lit(sizes.tolist()), F.col("class"))
    return placed.select("word", "class", F.log(F.col("n") / size).alias("within")), sizes


def encode(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_words, classes, within) and the sizes of the classes.

    ``classes`` has a byte for each word of the document, ``within`` is the sum over its words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_CHARS + 1)).cast("int")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), chunk.alias("chunk"))

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        word, n = np.unique(np.concatenate([word_hashes(t) for t in rows["text"]]), return_counts=True)
        return pd.DataFrame({"chunk": key[0], "word": word, "n": n})

    def look_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("word")
        word, of, within = (known[c].to_numpy() for c in ("word", "class", "within"))
        places = [np.searchsorted(word, word_hashes(t)) for t in rows["text"]]
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [len(p) for p in places],
                             "classes": [of[p].astype(np.uint8).tobytes() for p in places],
                             "within": [float(within[p].sum()) for p in places]})

    # A chunk of the corpus asks for each of its words once.
    found = store_table(texts.groupBy("chunk").applyInPandas(count, "chunk int, word long, n long"), "chunk-words")
    known, sizes = vocabulary(found)
    known = found.select("chunk", "word").join(known, "word")
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = store_table(texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        look_up, f"doc_id {kind}, n_words long, classes binary, within double"), "word-classes")
    return encoded, sizes


def _sequence(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts in a row, edges between them, and the places of the words."""
    edge = np.full(2, CLASSES)
    row = np.concatenate([edge, *(x for classes in texts for x in (np.frombuffer(classes, np.uint8), edge))])
    return row, np.flatnonzero(row < CLASSES)


def _forward(net: Network, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and class probabilities at the given places."""
    hidden = net.bias + sum(net.context[i][row[at + step]] for i, step in enumerate(AROUND))
    np.tanh(hidden, out=hidden)
    out = hidden @ net.output + net.prior
    out -= out.max(1, keepdims=True)
    np.exp(out, out=out)
    out /= out.sum(1, keepdims=True)
    return hidden, out


def train(net: Network, row: np.ndarray, places: np.ndarray, rate: float = 0.5) -> None:
    """One pass of gradient steps over all words, in place."""
    for start in range(0, len(places), STEP):
        at = places[start:start + STEP]
        hidden, error = _forward(net, row, at)
        error[np.arange(len(at)), row[at]] -= 1
        error *= rate / STEP
        back = (error @ net.output.T) * (1 - hidden ** 2)
        net.output[...] -= hidden.T @ error
        net.prior[...] -= error.sum(0)
        net.bias[...] -= back.sum(0)
        for i, step in enumerate(AROUND):
            seen = row[at + step]
            order = np.argsort(seen.astype(np.uint8), kind="stable")
            first = np.flatnonzero(np.diff(seen[order], prepend=-1))
            net.context[i][seen[order][first]] -= np.add.reduceat(back[order], first)


def fit(encoded: DataFrame, start: Network) -> Network:
    """Train on all encoded documents, a copy per partition, and average the copies."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, seen = Network(*(part.copy() for part in start)), 0
        for batch in batches:
            row, places = _sequence(batch["classes"])
            train(net, row, places)
            seen += len(places)
        if seen:
            flat = np.concatenate([part.ravel() for part in net]).astype(float)
            yield pd.DataFrame({"i": np.arange(len(flat)), "value": flat * seen, "n": seen})

    copies = encoded.select("classes").mapInPandas(learn, "i int, value double, n long")
    mean = copies.groupBy("i").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("i")
    if not len(mean):
        return start
    ends = np.cumsum([part.size for part in start])[:-1]
    return Network(*(flat.reshape(part.shape).astype(np.float32)
                     for flat, part in zip(np.split(mean["value"].to_numpy(), ends), start)))


def score(encoded: DataFrame, net: Network) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_probability)."""
    @F.pandas_udf("double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            row, places = _sequence(batch)
            chances = [np.zeros(0)]
            for start in range(0, len(places), STEP):
                at = places[start:start + STEP]
                chances.append(np.log(np.maximum(_forward(net, row, at)[1][np.arange(len(at)), row[at]], 1e-30)))
            ends = np.cumsum([0, *map(len, batch)])
            yield pd.Series(np.diff(np.concatenate(([0], np.concatenate(chances).cumsum()))[ends]))

    scored = encoded.select("doc_id", "n_words", (rate("classes") + F.col("within")).alias("log_likelihood"))
    return scored.withColumn("mean_log_probability",
                             F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def score_documents(docs: DataFrame) -> DataFrame:
    """Fit the model on ``docs`` and score each of them."""
    encoded, sizes = encode(docs)
    return score(encoded, fit(encoded, new_network(sizes)))
