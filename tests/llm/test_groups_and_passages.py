"""Near-duplicate groups, repeated passages and source mixing against plain Python versions."""

import hashlib
import random

import xxhash

from reelvox.llm import mixing, passages, simhash

DOCS = "doc_id long, text string, source string, _row string, part int"


def made_up_docs(spark):
    """Made-up texts: copies, near copies, shared passages, odd white space, empty and null texts."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "naïve", "x y"]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, long = line(40), line(3000)
    texts = [line(60), shared, f"{line(5)}\n{shared}\t {line(9)}", f"{shared} {shared}", long, long + " end",
             long.upper(), None, "", "  \n", "one", "one two", line(12), line(13), " ".join(["again"] * 50)]
    texts += [texts[0]] * 3 + [f"{line(20)} {shared[:80]} {line(20)}" for _ in range(5)]
    rows = [(i * 3, t, draw.choice(["a", "b", "", None]), "mine", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3), rows


def ascii_split(text):
    return (text or "").encode().split()


def test_groups_match_comparing_all_pairs(spark):
    docs, rows = made_up_docs(spark)

    def fingerprint(text):
        words = ascii_split(text.encode().lower().decode() if text else "")
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r._print % 2 ** 64, r._group) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_per_group(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns


def test_every_pair_within_two_bits_is_linked(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)] + [0, 2 ** 64 - 1]
    near = [b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in base for _ in range(5)]
    values = sorted({v - 2 ** 64 if v >= 2 ** 63 else v for v in base + near})
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "_print long")).collect()
    assert len(found) == len(expected) and {(r.a, r.b) for r in found} == expected


def left_by_rule(rows, window=13):
    first, out = {}, {}
    runs = lambda words: [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    for key, text, *_ in sorted(rows):
        for run in runs(ascii_split(text)):
            first.setdefault(run, key)
    for key, text, *_ in rows:
        words = ascii_split(text)
        gone = {i + j for i, run in enumerate(runs(words)) if first[run] < key for j in range(window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_passages_removed_match_the_rule(spark, monkeypatch):
    docs, rows = made_up_docs(spark)
    for size in (passages.PART_CHARS, 4000):  # one part, and many
        monkeypatch.setattr(passages, "PART_CHARS", size)
        monkeypatch.setattr(passages, "BUCKET_CHARS", size)
        got = passages.remove_repeated(docs, with_text=False).select("_row.doc_id", "_n_words", "_n_removed", "_digest")
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == left_by_rule(rows)
        monkeypatch.setattr(passages, "MOST_BUCKETS", 3)  # the small buckets are then dealt in two steps
        monkeypatch.setattr(passages, "FREQUENT", 3)


def test_passages_frequent_within_a_batch(spark):
    line = " ".join(f"common{i}" for i in range(15))
    rows = [(i, f"own{i} {line} tail{i}") for i in range(300)]
    cut = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = dict(cut.collect())
    assert got[0] == rows[0][1]
    assert all(got[i].split() == [f"own{i}", f"tail{i}"] for i in range(1, 300))


def test_rows_without_an_id_keep_their_text(spark):
    line = " ".join(f"word{i}" for i in range(20))
    rows = [(None, line), (None, line), (None, None), (7, line), (7, line), (9, f"{line} end")]
    cut = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, cut), key=str) == sorted([*rows[:5], (9, "end")], key=str)


def test_passages_whose_hashes_agree_in_half_their_bits(spark):
    rest = " ".join(f"word{i}" for i in range(12))
    first, second = f"start150129 {rest}", f"start256408 {rest}"
    a, b = (int(passages.window_hashes(passages.words(text.encode())[2])[0]) for text in (first, second))
    assert a != b and a % 2 ** 32 == b % 2 ** 32
    rows = [(1, first), (2, f"{second} two"), (3, f"{second} three")]
    cut = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    # All three share the last twelve words, one too few for a window.
    assert dict(cut.collect()) == {**dict(rows[:2]), 3: "three"}


def test_mix_reaches_targets_and_keeps_columns(spark):
    rows = [(i, "a b c d", s, "mine", 0) for s, n in (("x", 4000), ("y", 4000), (None, 100)) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("part", "_size")
    counts = {}
    for r in mixing.mix_sources(docs).collect():
        counts[r.source] = counts.get(r.source, 0) + 4
        assert r._size == 0
    # The null source stops at three times its 400 words; x and y share the rest 5 to 2.
    rest = 32_400 - 1200
    assert counts[None] == 1200
    assert abs(counts["x"] / (rest * 5 / 7) - 1) < 0.05 and abs(counts["y"] / (rest * 2 / 7) - 1) < 0.05


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (simhash.keep_one_per_group(docs), passages.without_repeats(docs), mixing.mix_sources(docs)):
        assert result.columns == docs.columns and result.count() == 0


def test_compared_fingerprints_are_shuffled_not_broadcast(spark):
    """Placing makes dozens of rows of one fingerprint, so a small input says nothing about the join's size."""
    found = simhash.links(spark.range(100).selectExpr("xxhash64(id) AS _print"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
