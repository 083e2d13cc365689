"""Hard negatives against comparing all rows."""

import numpy as np
from pyspark.sql import functions as F

from reelvox.llm import negatives

COLUMNS = "id long, label int, vector array<int>, rank int"


def by_comparing_all(rows, positives=5, count=10):
    out = set()
    for anchor, label, x in rows:
        if anchor % 10:
            continue
        score = lambda row: sum(a * b for a, b in zip(x, row[2]))
        order = lambda row: (-score(row), row[0])
        for positive in sorted((r for r in rows if r[1] == label and r[0] != anchor), key=order)[:positives]:
            p = score(positive)
            hard = sorted((r for r in rows if r[1] != label and 30 * p <= 100 * score(r) <= 90 * p), key=order)[:count]
            out |= {(anchor, positive[0], rank, r[0], p, score(r)) for rank, r in enumerate(hard, 1)}
    return out


def test_negatives_match_comparing_all(spark, monkeypatch):
    draw = np.random.default_rng(4)
    x = draw.integers(-90, 90, (400, 18)) + draw.integers(-60, 60, (8, 18))[draw.integers(0, 8, 400)]
    x[50:120] = x[50]  # copies, whose ties go to the smaller id
    x[120] = 0
    rows = [(i * 3 - 200, int(draw.integers(0, 4)), v) for i, v in enumerate(x.tolist())]
    odd = [(None, 1, x[0].tolist()), (9001, None, x[0].tolist()), (9010, 1, None), (9020, 1, [None] * 18), (9030, 1, []),
           (9040, 1, [1, 2]), rows[7], rows[7]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], COLUMNS).repartition(3)
    expected = by_comparing_all(rows)
    assert len(expected) > 500
    for size in (negatives.BLOCK, 30):  # one block, and many
        monkeypatch.setattr(negatives, "BLOCK", size)
        found = [tuple(r) for r in negatives.mine(table, F.col("id") % 10 == 0).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_no_vectors(spark):
    assert negatives.mine(spark.createDataFrame([], COLUMNS), F.col("id") % 10 == 0).count() == 0
