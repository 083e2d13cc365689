"""Align two tokenizers over a corpus, and measure how well each document fits the usual pairs.

Both tokenizers cut the same bytes, a blank and the text.  Where tokens of both end, a group of
tokens closes; every token of a group is linked with every token that the other one has there.
A pair of ids counts once for each document that has it linked.

Most texts of a corpus have copies.  So documents are brought together by their full text, each
distinct text is tokenised and aligned once, and its pairs count as often as it has documents.
Its measures then go to all of them.  The corpus-wide counts return by chunks of texts, each of
which asks for its pairs once.

Texts that are null, empty or changed by a tokenizer, such as one that holds the mark for
blanks, have no tokens: all measures are 0 and the digest is empty.  Rows are measured one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import store, store_table
from reelvox.llm.pieces import BLANK, processor

# How the byte-level tokenizer splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32 << 20
PIECES = 1 << 15  # a pair is one number: the byte-level id times this, plus the piece's id
WITHIN, HALF, END = 0, 1, 2  # what follows a token in a group

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def rank_bytes(path: str | None = None) -> bytes:
    """The byte-level vocabulary as ranks, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Aligner:
    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytewise = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.pieces = processor(model)
        ids = range(self.pieces.get_piece_size())
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[list(tokens.values())] = [len(t) for t in tokens]
        self.size_b = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace(BLANK, " ").encode())
                                for i in ids])
        self.shown = [f"{i}{mark}" for i in range(max(len(self.size_a), len(ids))) for mark in ",|;"]

    def align(self, text: str) -> tuple:
        """The four measures, the digest of the groups, the distinct pairs and how often each is linked."""
        if not text or self.pieces.normalize(text) != BLANK + text.replace(" ", BLANK) or BLANK in text:
            return 0, 0, 0, 0, "", b"", b""
        a, b = np.array(self.bytewise.encode_ordinary(" " + text)), self.pieces.encode_as_numpy(text).astype(np.int64)
        ends_a, ends_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        start_b = in_b.cumsum() - in_b
        # In the text of the groups, the tokens of b stand behind all of a up to their group.
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + start_b[group_a]] = 3 * a + np.where(np.diff(group_a, append=-1) != 0, HALF, WITHIN)
        shown[np.arange(len(b)) + in_a.cumsum()[group_b]] = 3 * b + np.where(np.diff(group_b, append=-1) != 0, END, WITHIN)
        groups = "".join(map(self.shown.__getitem__, shown.tolist()))[:-1]
        links = in_b[group_a]
        nth = np.arange(links.sum()) - np.repeat(links.cumsum() - links, links)
        pairs, times = np.unique(np.repeat(a, links) * PIECES + b[np.repeat(start_b[group_a], links) + nth], return_counts=True)
        return (len(a), len(b), len(ends), int(links.sum()), sha256(groups.encode()).hexdigest(),
                pairs.astype(np.int32).tobytes(), times.astype(np.int32).tobytes())


@cache
def aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def measure(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    ``count_sum`` adds the corpus-wide counts of all links, ``n_best`` tells how many of them
    have no pair with a higher count for their byte-level id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("text"), F.lit(size // CHUNK_CHARS + 1)).cast("int").alias("chunk")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = aligner(ranks, model).align
        for batch in batches:
            found = pd.DataFrame([align(t) for t in batch["text"]], columns=[*MEASURES, "groups_sha256", "pairs", "times"])
            yield pd.concat([batch[["digest", "chunk", "copies"]], found], axis=1)

    columns = "digest string, chunk int, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = store_table(texts.select(F.sha2("text", 256).alias("digest"), chunk, "copies", "text").mapInPandas(
        tokenise, f"{columns}, pairs binary, times binary"), "aligned-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby("chunk"):
                held = [np.frombuffer(p, np.int32) for p in rows["pairs"]]
                pair, place = np.unique(np.concatenate(held), return_inverse=True)
                n = np.bincount(place, np.repeat(rows["copies"], [len(h) for h in held]), len(pair))
                yield pd.DataFrame({"chunk": key, "pair": pair, "n": n.astype(np.int64)})

    found = store(aligned.select("chunk", "pairs", "copies").mapInPandas(count, "chunk int, pair int, n long")
                  .groupBy("chunk", "pair").agg(F.sum("n").alias("n")))
    counts = found.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.floor(F.col("pair") / PIECES))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    known = found.select("chunk", "pair").join(
        counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair")

    def look_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        pair, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))
        sums = []
        for pairs, times in zip(rows["pairs"], rows["times"]):
            at, times = np.searchsorted(pair, np.frombuffer(pairs, np.int32)), np.frombuffer(times, np.int32).astype(np.int64)
            sums.append((int(times[best[at].astype(bool)].sum()), int((n[at] * times).sum())) if len(at) else (0, 0))
        return rows[["digest", *MEASURES, "groups_sha256"]].assign(n_best=[s[0] for s in sums], count_sum=[s[1] for s in sums])

    measured = aligned.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        look_up, "digest string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    value = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(measured, "digest", "left").select(
        "doc_id", *map(value, [*MEASURES, "n_best", "count_sum"]), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
