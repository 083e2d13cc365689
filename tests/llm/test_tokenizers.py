"""Piece encoding against the library it follows, and alignment against a plain version."""

import hashlib
import os
import random
from collections import Counter

from tokenizers import Tokenizer

from reelvox.llm import alignment, pieces

# Made-up texts: blanks of any number, characters without a piece, pieces of blanks and of markers.
PARTS = ["a", "b", "e", "t", "th", " ", "  ", " " * 17, "é", "ß", "中", "门", "\n", "\t", "1", "0", "..", "==", "😀", "▁",
         "aaaa", "the", "ing", "<s>", "<0x0A>", "\x00"]


def random_texts(n, longest=14):
    draw = random.Random(1)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randrange(longest))) for _ in range(n)]


def test_pieces_equal_the_library_s(spark):
    texts = [None, "", " ", "x" * 5000, "中" * 3000, *random_texts(3000)]
    model = pieces.model_bytes()
    library = pieces.processor(model)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, token string")
    rows = pieces.decode(pieces.encode(docs.unionByName(docs), model), model).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert (row._ids, row._decoded, row.token) == (ids, library.decode(ids), "mine")
    for row in pieces.digests(docs, model).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), *(hashlib.sha256(t.encode()).hexdigest()
                                              for t in (",".join(map(str, ids)), library.decode(ids))))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(docs, pieces.model_bytes()), pieces.model_bytes()).count() == 0


def test_alignment_matches_a_plain_version(spark, monkeypatch):
    bytewise = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    library = pieces.processor(pieces.model_bytes())
    texts = [None, "", " ", "The end. <|endoftext|> Naïve 中文 😀", "x " * 3000, *random_texts(200, 40)]
    texts += texts[:40] + [texts[3]] * 50
    letters = {b: chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None for b in range(256)}
    spare = iter(range(256, 512))
    as_byte = {letter or chr(next(spare)): b for b, letter in letters.items()}

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(as_byte[c] for c in bytewise.id_to_token(i))) for i in bytewise.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, library.id_to_piece(i)) for i in library.encode(text))]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return []
        out, left, right = [], b"", b""
        while a or b:
            if not out or (left == right and left):
                out.append(([], []))
                left = right = b""
            side, ids = (a, 0) if len(left) <= len(right) and a else (b, 1)
            i, token = side.pop(0)
            out[-1][ids].append(i)
            left, right = (left + token, right) if ids == 0 else (left, right + token)
        return out

    found = [groups(t) for t in texts]
    counts = Counter(pair for g in found for pair in {(i, j) for a, b in g for i in a for j in b})
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, chunk int")
    for size in (alignment.CHUNK_CHARS, 2000):
        monkeypatch.setattr(alignment, "CHUNK_CHARS", size)
        rows = alignment.measure(docs.repartition(3), alignment.rank_bytes(), pieces.model_bytes()).collect()
        assert len(rows) == len(texts)
        for row in rows:
            g = found[row.doc_id]
            links = [(i, j) for a, b in g for i in a for j in b]
            shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
            assert tuple(row)[1:] == (
                sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links),
                sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
                hashlib.sha256(shown.encode()).hexdigest() if g else "")
