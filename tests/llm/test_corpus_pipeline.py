"""The corpus pipeline from end to end, with planted copies and benchmark passages made up for the test."""

import os
import random
import tempfile

import corpus_pipeline
from reelvox.llm.common import read
from tests.conftest import data_dir


def test_stages_take_effect_and_keep_the_columns(spark):
    source = data_dir("sf0.001")
    docs = read(spark, source, "documents")
    good = [r.text for r in docs.join(read(spark, source, "labels").where("quality = 1"), "doc_id").orderBy("doc_id").limit(40).collect()]
    item = max((r.text for r in read(spark, source, "benchmark").collect() if r.text), key=len)
    draw = random.Random(8)
    sentences = [s for text in good for s in text.split(". ") if len(s.split()) > 3]
    text = lambda n: ". ".join(draw.choice(sentences) for _ in range(n))
    original, passage = text(12), text(9)
    planted = {900_001: original, 900_002: original, 900_003: f"{text(12)}. {item} {text(12)}",
               900_004: f"{text(12)}. {passage}", 900_005: f"{text(14)}. {passage}", 900_006: None, 900_007: ""}
    columns = {"doc_id": 0, "text": "", "lang": "en", "source": "made up", "n_chars": 0}
    rows = spark.createDataFrame([tuple({**columns, "doc_id": i, "text": t, "n_chars": len(t or "")}[c] for c in docs.columns)
                                  for i, t in planted.items()], docs.schema)
    folder = tempfile.mkdtemp(prefix="reelvox-test-")
    for name in ("labels", "benchmark"):
        read(spark, source, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    docs.unionByName(rows).write.parquet(os.path.join(folder, "documents.parquet"))

    kept = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        before, kept = {r.doc_id: r.text for r in kept.collect()}, stage(spark, kept, folder).checkpoint()
        after = {r.doc_id: r.text for r in kept.collect()}
        assert kept.columns == docs.columns and set(after) <= set(before)
        if name == "near_duplicates":
            assert 900_001 in after and 900_002 not in after and {900_006, 900_007} & set(after) <= {900_006}
        if name == "repeated_passages":
            assert set(after) == set(before) and len(after[900_005]) < len(before[900_005]) - len(passage) // 2
            assert all(r.n_chars == len(r.text or "") for r in kept.collect() if r.text is not None)
        if name == "benchmark_leaks":
            assert 900_003 in before and 900_003 not in after and 900_004 in after

    mixed = corpus_pipeline.run(spark, folder)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_duplicates", "repeated_passages", "benchmark_leaks", "source_mix"]
    found = {r.doc_id for r in mixed.select("doc_id").collect()}
    assert found and not found & {900_002, 900_003}
