"""The dimension builders, the URL list scan and the source union against their reference SQL.

Each query runs on Spark over whole tables and is compared, as a multiset of
rows (as a sequence where file order is part of the result), with its DuckDB
statement over the same Parquet files.
"""

import os
from collections import Counter

import duckdb
import pytest

from talentgrid import runs
from talentgrid.operators import dimensions
from talentgrid.sources import postings_io

TABLES = [
    "raw_postings",
    "posting_events",
    "skill_taxonomy",
    "skill_facets",
    "role_prototypes",
    "syllabi",
    "url_lines",
]

CASES = [
    ("skill_dimension", runs.skill_dimension, dimensions.EFFECTIVE_SKILLS_SQL, False),
    ("alias_table", runs.alias_table, dimensions.MATCH_ALIASES_SQL, False),
    ("role_dimension", runs.role_dimension, dimensions.ROLE_PROTOTYPES_SQL, False),
    ("role_skill_weights", runs.role_skill_weights, dimensions.ROLE_SKILL_WEIGHTS_SQL, False),
    ("syllabus_dimension", runs.syllabus_dimension, dimensions.SYLLABUS_SKILLS_SQL, False),
    ("url_list_scan", runs.url_list_scan, postings_io.URL_LIST_SQL, True),
    ("source_union", runs.source_union, runs.RAW_BATCH_UNION_SQL, False),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, root, duck, name, query, sql, ordered):
    df = query(spark, root)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert cols == df.columns
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want)
    assert len(got) > 0
