"""Row order across the files of one table."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from talentgrid.operators import dimensions, ingest, role_models
from talentgrid.sources.tables import Corpus


def test_last_taxonomy_row_wins_across_files(spark, tmp_path):
    folder = tmp_path / "skill_taxonomy.parquet"
    folder.mkdir()

    def write(name, rows):
        columns = ("skill_id", "name", "facet", "ai_era", "aliases", "require_context")
        types = (pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.list_(pa.string()), pa.bool_())
        pq.write_table(pa.table({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(zip(columns, types, strict=True))}), folder / name)

    write("part-0.parquet", [("sql", "old name", 1, None, ["sql"], False)])
    write("part-1.parquet", [("sql", "new name", 1, None, ["sql"], False), *[(f"s{i}", "x" * 50, 1, None, [f"a{i}"], False) for i in range(5000)]])
    facets = spark.createDataFrame([(1, "data", False)], "facet int, name string, ai_era boolean")
    dim = dimensions.skill_dim(Corpus(spark, str(tmp_path)).skill_taxonomy, facets)
    assert [r["name"] for r in dim.filter("skill_id = 'sql'").collect()] == ["new name"]


def test_company_in_the_eleventh_link(spark):
    links = "".join(f"<a href='/{i}'>link {i}</a>" for i in range(10))
    html = f"<html><header>{links}<a href='/c'>Example Ltd</a></header></html>"
    page = spark.createDataFrame([(html, "104")], "html string, source string")
    assert page.select(ingest.extract_company(F.col("html"), F.col("source")).alias("c")).first()["c"] == "Example Ltd"


def test_all_listings_without_a_limit(spark):
    body = json.dumps({"data": {"list": [{"jobNo": str(i)} for i in range(30)]}})
    replies = spark.createDataFrame([("k", 1, 200, body)], "keyword string, keyword_ord long, status int, body string")
    assert ingest.flatten_search_results(replies, None).count() == 30
    assert ingest.flatten_search_results(replies, 20).count() == 20


def test_labels_hold_for_repeated_ids(spark):
    features = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "posting_id string, x int")
    labels = spark.createDataFrame([("a", "data_engineer")], "posting_id string, role string")
    assert role_models.labelled_examples(features, labels).count() == 2
