"""Remove passages that an earlier document already has, located by Aho-Corasick automata.

A window is 13 consecutive words.  Every word covered by a window that also stands in a
document with a smaller doc_id is removed.  The corpus is dealt into parts by doc_id.

1. Confirm: 64-bit hashes of all windows are dealt to buckets, eight or nine bytes each.  A
   bucket finds which windows recur, the first document of all that has each, and for every
   part the first document there, which will lend its text.
2. Compile: those documents give the passages that recur in their part.  Cut into seven-word
   phrases, the passages become the part's own automaton. Each window holds one whole phrase.
3. Locate: all documents of the part stream through its automaton, and the words around
   every phrase found are compared.

So texts are shuffled once and each document meets one automaton. The size of a bucket, a
part and its automaton stays the same however large the corpus is.  A window that is
frequent within a slice of the corpus goes to buckets of that slice, which sort out the
parts; the window's own bucket only gets the slice's first document.

Null, empty and short texts lose nothing. Rows that share a doc_id do not cut each other,
and meet in one part; ids should not repeat in a large share of all rows.  Rows without a
doc_id are kept whole and cut nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import mix, words

WINDOW, PHRASE = 13, 7
REACH = WINDOW - PHRASE  # how far a window can go beyond a phrase in it
MATCHES = 1 << 16
SLICE_CHARS, BUCKET_CHARS, PART_CHARS = 16 << 20, 8 << 20, 2 << 20
MOST_BUCKETS = 8192  # dealt at once; a larger corpus deals twice
FREQUENT = 64
NEVER = np.iinfo(np.int64).max

DEALT = "bucket long, common boolean, low long, base long, gaps binary, ids binary, n int"


def window_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash per run of 13 word hashes."""
    n = max(0, len(hashes) - WINDOW + 1)
    total = np.zeros(n, np.uint64)
    for i in range(WINDOW if n else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(total)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 as rows of as few bytes as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _widen(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :len(data) // n] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return wide.view("<u8").ravel()


def _pack(hashes: np.ndarray, ids: np.ndarray, bucket: np.ndarray, common: bool) -> pd.DataFrame:
    """A row for each bucket, from windows in the order of their hashes."""
    first = _starts(bucket)
    ends = np.append(first[1:], len(hashes))
    gaps = np.diff(hashes, prepend=hashes[:1])
    gaps[first] = 0
    base = ids.min()
    gaps, offsets = _narrow(gaps), _narrow((ids - base).view(np.uint64))
    cut = lambda rows: [rows[a:b].tobytes() for a, b in zip(first, ends)]
    return pd.DataFrame({"bucket": bucket[first].astype(np.int64), "common": common, "low": hashes[first].view(np.int64),
                         "base": base, "gaps": cut(gaps), "ids": cut(offsets), "n": (ends - first).astype(np.int32)})


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    hashes = [np.cumsum(_widen(g, n)) + np.uint64(low % 2 ** 64) for g, n, low in zip(rows["gaps"], rows["n"], rows["low"])]
    ids = [_widen(i, n).view(np.int64) + base for i, n, base in zip(rows["ids"], rows["n"], rows["base"])]
    return np.concatenate(hashes), np.concatenate(ids)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts, a bounded amount of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"], batch["text"]):
            if text:
                ids.append(key)
                texts.append(text)
                size += len(text)
            if size >= SLICE_CHARS:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def _recurring(docs: DataFrame, buckets: int, parts: int) -> DataFrame:
    """(part, lender, hash, first): windows that recur, and the first document in ``part`` that has each.

    ``first`` tells that no other part has an earlier one.
    """
    coarse = min(buckets, MOST_BUCKETS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _slices(batches):
            found = [words(t)[2] for t in texts]
            size = np.array([len(f) for f in found])
            hashes = window_hashes(np.concatenate(found))
            key = np.repeat(ids, size)
            nth = np.repeat(np.arange(len(ids)), size)
            inside = nth[:len(hashes)] == nth[len(nth) - len(hashes):]
            hashes, key = hashes[inside], key[:len(hashes)][inside]
            if not len(hashes):
                continue
            order = np.argsort(hashes)
            hashes, key = hashes[order], key[order]
            start = _starts(hashes)
            count = np.diff(np.append(start, len(hashes)))
            often = np.repeat(count >= FREQUENT, count)
            if often.any():
                # The slice has buckets of its own for frequent windows, after the ordinary ones.
                own = buckets + int(mix(ids[:1].view(np.uint64))[0] % np.uint64(buckets))
                yield _pack(hashes[often], key[often], np.full(often.sum(), own), False)
                lowest = np.minimum.reduceat(key, start)[count >= FREQUENT]
                yield _pack(hashes[start[count >= FREQUENT]], lowest, _bucket(hashes[start[count >= FREQUENT]], coarse), True)
            if not often.all():
                yield _pack(hashes[~often], key[~often], _bucket(hashes[~often], coarse), False)

    def deal_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From coarse to fine buckets, in larger pieces than single slices would give."""
        for batch in batches:
            own = batch["bucket"] >= buckets
            yield batch[own]
            for (_, common), rows in batch[~own].groupby(["bucket", "common"]):
                hashes, ids = _unpack(rows)
                order = np.argsort(hashes)
                yield _pack(hashes[order], ids[order], _bucket(hashes[order], buckets), bool(common))

    def recur(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, ids = _unpack(rows)
        common = np.repeat(rows["common"].to_numpy(bool), rows["n"])
        if key[0] < buckets:
            order = np.argsort(hashes)
            start = _starts(hashes[order])
            count = np.diff(np.append(start, len(hashes)))
            order = order[np.repeat((count > 1) | np.logical_or.reduceat(common[order], start), count)]
            hashes, ids, common = hashes[order], ids[order], common[order]
        part = np.mod(ids, parts)
        order = np.lexsort((ids, part, hashes))
        hashes, ids, part, common = hashes[order], ids[order], part[order], common[order]
        lead = _starts(hashes, part)
        first = np.zeros(len(lead), bool)
        wanted = np.ones(len(lead), bool)
        if key[0] < buckets and len(lead):
            start = _starts(hashes)
            count = np.diff(np.append(start, len(hashes)))
            owner = np.repeat(np.minimum.reduceat(ids, start), count)[lead]
            shared = np.repeat(np.logical_or.reduceat(common, start), count)[lead]
            first = ids[lead] == owner
            last = ids[np.append(lead[1:], len(ids)) - 1]
            wanted = (last > owner) | (shared & first)
        lead = lead[wanted]
        return pd.DataFrame({"part": part[lead].astype(np.int32), "lender": ids[lead], "hash": hashes[lead].view(np.int64),
                             "first": first[wanted]})

    dealt = docs.mapInPandas(deal, DEALT)
    if buckets > coarse:
        dealt = dealt.repartition("bucket").mapInPandas(deal_on, DEALT)
    return dealt.groupBy("bucket").applyInPandas(recur, "part int, lender long, hash long, first boolean")


def _letters(hashes: np.ndarray) -> str:
    """Four letters per word, of 16 each, with the first from an alphabet of its own.

    An automaton looks through a node's branches one by one, so few letters keep it fast;
    the first letter keeps matches from starting within a word.
    """
    nibbles = (hashes[:, None] >> np.array([32, 36, 40, 44], np.uint64)).astype(np.uint8) & 15
    return (nibbles + np.array([80, 64, 64, 64], np.uint8)).tobytes().decode("latin-1")


class Automaton:
    """The passages that recur in one part of the corpus, found in documents by their phrases."""

    def __init__(self):
        # All passages one after another, with gaps that equal no word, and for each
        # window the last document that keeps it.
        self.words, self.keeps, self.size = [np.zeros(REACH, np.uint64)], [np.full(REACH, NEVER)], REACH
        self.phrases: dict[str, list[int]] = {}
        self.search = None

    def add(self, passage: np.ndarray, keeps: np.ndarray) -> None:
        """``passage`` has the hashes of its words, ``keeps`` a document for each of its windows."""
        letters = _letters(passage)
        for at in range(0, len(passage) - PHRASE + 1, PHRASE):
            self.phrases.setdefault(letters[4 * at:4 * (at + PHRASE)], []).append(self.size + at)
        self.words += [passage, np.zeros(REACH, np.uint64)]
        self.keeps += [keeps, np.full(len(passage) - len(keeps) + REACH, NEVER)]
        self.size += len(passage) + REACH

    def compile(self) -> None:
        self.words, self.keeps = np.concatenate(self.words), np.concatenate(self.keeps)
        self.search = ahocorasick.Automaton()
        for phrase, places in self.phrases.items():
            self.search.add_word(phrase, places)
        self.search.make_automaton()

    def covered(self, doc_id: int, hashes: np.ndarray) -> np.ndarray:
        """Which words lie in a window that an earlier document has."""
        begins = np.zeros(len(hashes) + WINDOW, np.int64)  # how many windows to cut begin at each word
        if self.phrases and len(hashes) >= WINDOW:
            edge = np.ones(REACH, np.uint64)
            padded = np.concatenate((edge, hashes, edge))
            starts, places = [], []
            for end, found in self.search.iter(_letters(hashes)):
                places += found
                starts += [end // 4 - PHRASE + 1] * len(found)
                if len(places) >= MATCHES:
                    self._follow(doc_id, padded, starts, places, begins)
                    starts, places = [], []
            if places:
                self._follow(doc_id, padded, starts, places, begins)
        open_windows = np.cumsum(begins)[:len(hashes)]
        open_windows[WINDOW:] -= np.cumsum(begins)[:max(0, len(hashes) - WINDOW)]
        return open_windows > 0

    def _follow(self, doc_id: int, padded: np.ndarray, starts: list[int], places: list[int], begins: np.ndarray) -> None:
        """Mark where windows begin that hold a phrase found and agree in all words."""
        start, place = np.array(starts), np.array(places)
        span = np.arange(-REACH, PHRASE + REACH)
        same = padded[start[:, None] + REACH + span] == self.words[place[:, None] + span]
        back = np.logical_and.accumulate(same[:, :REACH][:, ::-1], axis=1).sum(1)[:, None]
        ahead = np.logical_and.accumulate(same[:, REACH:], axis=1).sum(1)[:, None]
        before = np.arange(REACH + 1)  # words of the window before the phrase
        cut = (back >= before) & (ahead >= WINDOW - before) & (self.keeps[place[:, None] - before] < doc_id)
        begins[(start[:, None] - before)[cut]] = 1


def _compile(ids: list, hashes: list[np.ndarray], found: pa.Table) -> Automaton:
    """The automaton of a part, from the documents that lend the text of its recurring windows."""
    automaton = Automaton()
    lender, window, first = (found.column(c).to_numpy() for c in ("lender", "hash", "first"))
    order = np.lexsort((~first, lender, window))
    order = order[_starts(window[order])]  # of several lenders the first
    order = order[np.argsort(lender[order], kind="stable")]
    lender, window, first = lender[order], window[order], first[order]
    lent = _starts(lender)
    ranges = dict(zip(lender[lent].tolist(), zip(lent, np.append(lent[1:], len(lender)))))
    for key, text in zip(ids, hashes):
        begin, end = ranges.get(key, (0, 0))
        if begin == end or len(text) < WINDOW:
            continue
        # A window that repeats in its lender counts once. Wanted ones come in the order of their hashes.
        keys, place = np.unique(window_hashes(text).view(np.int64), return_index=True)
        at = np.minimum(np.searchsorted(keys, window[begin:end]), len(keys) - 1)
        held = keys[at] == window[begin:end]
        place, keeps = place[at[held]], np.where(first[begin:end], key, key - 1)[held]
        order = np.argsort(place)
        place, keeps = place[order], keeps[order]
        for run in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place) > 1) + 1):
            if len(run):
                automaton.add(text[place[run[0]]:place[run[-1]] + WINDOW], keeps[run])
    automaton.compile()
    return automaton


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words marked, each with the white space after it."""
    keep, stops = [text[:starts[0]]], np.append(starts[1:], len(text))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    for first, last in zip(edges[::2], edges[1::2]):
        keep.append(text[starts[first]:stops[last - 1]])
    return b"".join(keep)


def _prime_from(n: int) -> int:
    """The first prime number from ``n``, so that ids of any stride spread over all parts."""
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def remove_repeated(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` without the text as the struct _row, with the text left (_text), _n_words, _n_removed and _digest.

    _digest is the SHA-256 of the words kept, joined by single spaces.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = size // BUCKET_CHARS + 1, _prime_from(size // PART_CHARS + 2)
    text = F.col("text").cast("binary").alias("text")
    found = _recurring(docs.where("doc_id is not null").select("doc_id", text), buckets, parts)
    others = [c for c in docs.columns if c != "text"] if with_text else ["doc_id"]
    rows = docs.select(F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int").alias("part"),
                       F.col("doc_id").alias("id"), text, F.struct(*[docs[f"`{c}`"] for c in others]).alias("row"))

    def locate(docs: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = docs.column("id").to_pylist(), docs.column("text").to_pylist()
        placed = [words(t or b"") for t in texts]
        automaton = _compile(ids, [p[2] for p in placed], found) if len(found) else None
        lefts, n_removed, digests = [], [], []
        for key, text, (starts, ends, hashes) in zip(ids, texts, placed):
            left, n = text, 0
            if automaton and key is not None:
                gone = automaton.covered(key, hashes)
                n = int(gone.sum())
                left = _cut(text, starts, ends, gone) if n else text
            lefts.append(left if with_text else None)
            n_removed.append(n)
            digests.append(hashlib.sha256(b" ".join((left or b"").split())).hexdigest())
        return pa.table({"_row": docs.column("row"), "_text": pa.array(lefts, pa.binary()),
                         "_n_words": pa.array([len(p[2]) for p in placed], pa.int64()),
                         "_n_removed": pa.array(n_removed, pa.int64()), "_digest": pa.array(digests, pa.string())})

    kind = rows.schema["row"].dataType.simpleString()
    return rows.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        locate, f"_row {kind}, _text binary, _n_words long, _n_removed long, _digest string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from the texts."""
    cut = remove_repeated(docs)
    return cut.select(*[(F.col("_text").cast("string") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
