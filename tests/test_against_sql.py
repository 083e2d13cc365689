"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from reelvox import jobs
from reelvox.plans import models_sql, rating_quality_sql, ratings_sql, reports_sql, reviews_sql
from tests.conftest import data_dir
from tests.oracle import diff_rows, duck_rows

SQL_MODULES = (ratings_sql, reviews_sql, rating_quality_sql, reports_sql, models_sql)


def _pairs():
    seen = set()
    for module in SQL_MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if query in seen or not hasattr(jobs, query):
                    continue
                seen.add(query)
                yield query, getattr(module, name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, folder, query, sql):
    tables = data_dir(folder)
    df = getattr(jobs, query)(spark, tables)
    columns, expected = duck_rows(sql, tables)
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
