"""Encode texts as SentencePiece ids and decode them again, through a table of prefixes.

The model's merges join neighbouring pieces whose text together is a piece, the best score
first and the leftmost of equal ones.  Under such merges every prefix of a text has exactly
one last piece: the one that fits to the last piece of what stands before it.  Two pieces fit
if merging their joint text leaves them apart.  So one pass over an automaton of all pieces
fills the table, whatever the length of a word, and the ids follow from its end backwards.

Pieces hold blanks at their start only, so words are encoded by themselves, and frequent ones
once.  Characters without a piece become one id for each of their bytes.

Null texts are encoded like empty ones: no ids, and an empty text when decoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
REMEMBERED = 64  # longest word that is kept for later texts
WORDS, PAIRS = 1 << 20, 1 << 20  # how many are kept at most
UNKNOWN = -1


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the one for BPE pieces in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@cache
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class PrefixTable:
    """Encodes normalised words by the last piece of each of their prefixes."""

    def __init__(self, model: bytes):
        library = processor(model)
        size = range(library.get_piece_size())
        self.text = [library.id_to_piece(i) for i in size]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in size if library.is_byte(i)}
        plain = [i for i in size if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i)
                                         or library.is_unused(i))]
        self.ids = {self.text[i]: i for i in plain}
        # Earlier merges have lower ranks. Single characters come before all merges.
        self.rank = [-library.get_score(i) if len(self.text[i]) > 1 else -inf for i in size]
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(plain, key=lambda i: len(self.text[i])):
            if len(self.text[i]) == 1 or self._find_halves(i):
                self.automaton.add_word(self.text[i], i)
        self.automaton.make_automaton()
        self.length = [len(t) for t in self.text]
        self.strange = re.compile(f"[^{re.escape(''.join(t for t in self.ids if len(t) == 1))}]")
        self.pairs: dict[int, bool] = {}  # whether two pieces fit
        self.remembered = lru_cache(WORDS)(self.encode)

    def _find_halves(self, piece: int) -> bool:
        """Find the two pieces whose merge makes ``piece``; some pieces no merge can reach."""
        text = self.text[piece]
        for at in range(1, len(text)):
            left, right = self.ids.get(text[:at]), self.ids.get(text[at:])
            if all(half is not None and (half in self.halves or len(self.text[half]) == 1) for half in (left, right)):
                if self.apart(left, right, (self.rank[piece], 0)):
                    self.halves[piece] = left, right
                    return True
        return False

    def apart(self, left: int, right: int, before: tuple = (inf, 0)) -> bool:
        """Whether no merge across the border of two pieces comes ``before`` the given one.

        Merges are undone, the latest first. Of equal ones the right one came later, so that
        a merge across the border goes first if it equals that one.
        """
        while True:
            across = self.ids.get(self.text[left] + self.text[right])
            if across is not None and (self.rank[across], 0) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = (self.rank[left], 0), self.halves[left][1]
            elif self.rank[right] > -inf:
                before, right = (self.rank[right], 1), self.halves[right][0]
            else:
                return True

    def encode(self, word: str) -> bytes:
        """The word's ids, four bytes each."""
        last, pairs, length = [None] * (len(word) + 1), self.pairs, self.length
        if self.strange.search(word):
            for at, character in enumerate(word, 1):
                if character not in self.ids:
                    last[at] = UNKNOWN
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - length[piece]]
                if before is None or before == UNKNOWN:
                    last[end] = piece
                    continue
                pair = before << 32 | piece
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.apart(before, piece)
                if fits:
                    last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece == UNKNOWN:
                ids += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= length[piece]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode_text(self, normalised: str) -> np.ndarray:
        return np.frombuffer(b"".join([self.remembered(w) if len(w) <= REMEMBERED else self.encode(w)
                                       for w in WORD.findall(normalised)]), np.int32)


@cache
def prefix_table(model: bytes) -> PrefixTable:
    return PrefixTable(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the column _ids: the ids of each whole text, without begin or end."""
    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, normalise = prefix_table(model), processor(model).normalize
        for batch in texts:
            yield pd.Series([table.encode_text(normalise(t)) if t else np.zeros(0, np.int32) for t in batch], dtype=object)

    return docs.withColumn("_ids", ids("text"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column _decoded: the text of _ids."""
    @F.pandas_udf("string")
    def text(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([processor(model).decode(row.tolist()) for row in batch], dtype=object)

    return encoded.withColumn("_decoded", text("_ids"))


def digests(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each text encoded and decoded, without moving the ids."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, library = prefix_table(model), processor(model)
        digest = lambda text: sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = table.encode_text(library.normalize(text)).tolist() if text else []
                rows.append((key, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
