"""Archives, vectors, notices, benchmark passages, URL lists and the two text models."""

import hashlib
import random
import re
from datetime import datetime, timedelta

import numpy as np
import xxhash

from reelvox.llm import (decontamination, language_model, licenses, quality, url_filter, vectors, warc)
from reelvox.llm.common import read
from tests.conftest import data_dir


def test_archived_pages_come_back(spark):
    page = "<p>é</p>" * 30
    pages = [(5, "http://a/1", page), (2, None, page), (9, "http://a/ b", page), (1, "http://a/2", "short"),
             (3, "http://a/3", "short"), (4, "", None), (6, "u", ""), (7, "u", "\r\n\r\n" + "x" * 300_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        body = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        copy = html == page and key != 2
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 2) if copy else ("response", None))
        assert copy or bytes(got[key].payload) == body
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7")).collect()] == [7]


def test_nearest_vectors_recall(spark):
    table = read(spark, data_dir("sf0.01"), "embeddings").select("vec_id", "embedding")
    rows = [r for r in table.collect() if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)
            and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        score = x @ x[query]
        score[query] = -np.inf
        best = set(ids[np.lexsort((ids, -score))[:20]])
        answer = found[ids[query]]
        assert sorted(answer) == list(range(1, 21))
        hits += len(best & {v for v, _ in answer.values()})
    assert hits / (20 * len(found)) >= 0.9


def test_nearest_among_many_copies(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(12_000, 32))
    copies = sorted(draw.permutation(12_000)[:4000].tolist())
    x[copies] = x[copies[0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest(table, table.where(f"vec_id in ({copies[3]}, {copies[-1]})")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    for query in (copies[3], copies[-1]):
        assert [found[query][i] for i in range(1, 21)] == [i for i in copies if i != query][:20]


def test_nearest_with_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]),
            (7, [float("nan"), 1.0]), (8, [3.0]), (9, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest(table, table.where("vec_id in (1, 4)")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(1, 2, 1.0), (1, 9, 1.0), (1, 3, 0.0)]
    assert vectors.nearest(table.limit(0), table).count() == 0


def test_license_phrases_by_words(spark):
    texts = ["MIT License", "the mit  license\nmit-license", "submit license", "mit licenses", None, "", "é mit license é",
             "Apache License or GENERAL public\tlicense", "mit mit license", "Permission is hereby granted, free of charge, to any "
             "person obtaining a copy of this software and associated documentation files.", "x " * 50_000 + "mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(words))
              if words[j:j + len(phrase.split())] == phrase.split()]
        places = sorted(j for j, _ in at)
        assert (got[i].n_words, got[i].n_base) == (len(words), len(at))
        firsts = (int(got[i].first_word), int(got[i].last_word)) if at else (got[i].first_word, got[i].last_word)
        assert firsts == ((places[0], places[-1]) if at else (None, None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in at}))
    assert got[9].labels == "mit" and got[9].score == 1.0 and got[2].labels == ""


def test_licenses_are_told_apart_by_their_names(spark):
    texts = ["This project is released under the Apache License.", "Released under the GNU General Public License.",
             "The album was released under the band's own license.", "Licensed under CC BY 4.0.", "Released under the MIT License",
             "Licensed under CC BY-NC 4.0", "License: BY CC 4.0, licensed under", "All rights belong to us"]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(got)] == ["apache", "gpl", "", "cc-by", "mit", "cc-by-nc", "cc-by", ""]


def test_license_notices_wrapped_over_lines(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:\n\n1. Redistributions")
    mit = ("Permission is hereby granted, free of charge, to any person\r\nobtaining a copy of this software "
           "and\r\nassociated documentation files (the \"Software\"), to deal")
    texts = [bsd, f"Copyright\n\n{mit}", bsd.replace("\n", "\n\n"), "All rights\nreserved", "All of it.\nRights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan(docs).collect()}
    assert got == {0: ("bsd", 1.0), 1: ("mit", 1.0), 2: ("", 0.0), 3: ("all-rights-reserved", 1.0), 4: ("", 0.0)}


def test_benchmark_passages_found_and_clean_texts_left(spark):
    draw = random.Random(1)
    line = lambda n: " ".join(f"t{draw.randrange(5000)}" for _ in range(n))
    items = [line(n) for n in (12, 30, 30, 80)] + [None, "", "two words"]
    changed = items[3].split()
    changed[40] = "other"
    texts = {1: f"{line(50)} {items[0]} {line(9)}", 2: items[1].upper(), 3: " ".join(changed), 4: line(400), 5: None, 6: "",
             7: f"{items[1]} {items[2]}", 8: " ".join(items[3].split()[:30]), 9: f"two words {line(5)}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {(1, 0), (2, 1), (3, 3), (7, 1), (7, 2)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, bench).collect()} == {4, 5, 6, 8, 9}
    assert decontamination.remove_leaks(docs, bench.limit(0)).count() == len(texts)


def test_benchmark_passages_cut_off_by_the_ends_of_a_text(spark):
    item, other = [f"t{i}" for i in range(60)], [f"u{i}" for i in range(40)]
    short = [f"s{i}" for i in range(14)]
    texts = {1: item[:30] + item[31:], 2: item[3:] + other, 3: other + item[:-3], 4: item[2:-2], 5: item[20:] + other,
             6: item[:40], 7: short[2:], 8: short[:-2], 9: short[3:], 10: item[:3]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short))], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.start, round(r.similarity, 2)) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {1: (0, 0, 0.85), 2: (0, 0, 0.9), 3: (0, 37, 0.9), 4: (0, 0, 0.93), 7: (1, 0, 0.8), 8: (1, 0, 0.8)}


def test_captures_meet_the_list_of_their_time(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    entries = [("Bad.com", True, day(2)), ("bad.com", False, day(5)), ("x.bad.com", True, day(4)), (None, True, day(0))]
    captures = [(1, "http://bad.com/", day(1)), (2, "http://bad.com/", day(2)), (3, "http://www.BAD.com:80/p", day(4)),
                (4, "http://bad.com", day(5)), (5, "http://x.bad.com/", day(9)), (6, "http://notbad.com/", day(3)),
                (7, None, day(3)), (8, "http://bad.com/", None)]
    got = url_filter.filter_captures(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, added boolean, at timestamp"))
    assert {r.capture_id: r.entry_domain for r in got.collect()} == {
        1: None, 2: "bad.com", 3: "bad.com", 4: None, 5: "x.bad.com", 6: None, 7: None, 8: None}


def test_quality_on_held_out_labels(spark):
    docs, labels = (read(spark, data_dir("sf0.1"), name) for name in ("documents", "labels"))
    trees = quality.fit(docs, labels.where("crc32(cast(doc_id as string)) % 3 != 1"))
    rated = quality.score(docs, trees).join(labels.where("crc32(cast(doc_id as string)) % 3 = 1"), "doc_id")
    right, common = rated.selectExpr("avg(int((_score >= 0.5) = (quality = 1)))",
                                     "greatest(avg(quality), 1 - avg(quality))").first()
    assert right > max(0.8, common)
    assert quality.score(docs.limit(3), None).where("_score = 0.5").count() == 3


def test_likelihood_prefers_the_usual_order(spark):
    usual = "the cat sat on the mat and the dog lay on the rug " * 40
    shuffled = usual.split()
    random.Random(0).shuffle(shuffled)
    rows = [(i, usual) for i in range(60)] + [(100, " ".join(shuffled)), (101, None), (102, "")]
    got = {r.doc_id: r for r in language_model.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got[0].mean_log_probability > got[100].mean_log_probability + 0.5
    assert (got[101].n_words, got[101].log_likelihood, got[101].mean_log_probability) == (0, 0.0, None)


def test_likelihood_tells_rare_words_from_frequent_ones(spark, monkeypatch):
    assert xxhash.xxh64_intdigest(b"the") >> 48 == xxhash.xxh64_intdigest(b"junk20284") >> 48
    rows = [(i, "the cat sat on the mat and the dog lay on the rug " * 20) for i in range(30)] + [(100, "the"), (101, "junk20284")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2 << 20, 4000):  # one chunk, and many
        monkeypatch.setattr(language_model, "CHUNK_CHARS", size, raising=False)
        got = {r.doc_id: r.log_likelihood for r in language_model.score_documents(docs).collect()}
        assert len(got) == len(rows) and got[101] < got[100] - 2
