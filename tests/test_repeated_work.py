"""Steps over every posting run once, however many skills and roles there are."""

from pyspark.sql import functions as F

from talentgrid import runs, schemas
from talentgrid.functions.matching import RoleScorer, RoleSpec, SkillMatcher, SkillSpec
from talentgrid.operators.role_models import prototype_role_clustering


def test_scores_per_role_tag_postings_once(spark, tmp_path):
    root = str(tmp_path)
    tables = {
        "raw_postings": (schemas.RAW_POSTING, {"title": "python"}),
        "skill_taxonomy": (schemas.SKILL_TAXONOMY, {"skill_id": "py", "name": "Python", "facet": 1, "aliases": ["python"]}),
        "skill_facets": (schemas.SKILL_FACETS, {"facet": 1, "name": "Languages", "ai_era": False}),
        "role_prototypes": (schemas.ROLE_PROTOTYPES, {"role": "dev", "priority": 1, "display_order": 1, "core_skills": ["py"]}),
    }
    for name, (schema, row) in tables.items():
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(f"{root}/{name}.parquet")
    for query in (runs.role_scoring, runs.prototype_similarity):
        plan = query(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("[py,Python,1,false]") == 1


def test_words_need_no_regex(spark):
    matcher = SkillMatcher([SkillSpec("py", "Python", 1, False, ("python", "python3"), False), SkillSpec("c", "C++", 1, False, ("c++", "結構化"), False)])
    tags = matcher.skills_sql("t")
    assert tags.count("RLIKE") == 1
    texts = ["python3, c++", "xpython c+++", "python結構化", "my_python c ++", None, "", "ac++", "c++1"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", F.expr(tags).alias("s")).orderBy("i").collect()
    assert [[s.skill_id for s in r.s] for r in got] == [["c", "py"], ["c"], ["c", "py"], ["py"], [], [], [], []]


def test_clustering_reads_the_vectors_once_a_round(spark, monkeypatch):
    roles = [RoleSpec(r, False, (), core, (), i, i, r) for i, (r, core) in enumerate([("one", ("a", "b")), ("two", ("c",))])]
    vectors = spark.createDataFrame([("p", ["a"]), ("q", ["a", "c", "d"]), ("r", ["d"]), ("s", []), ("t", ["c", "d"]), (None, ["b"])], "posting_id string, ids array<string>")
    calls, collect = [], type(vectors).collect
    monkeypatch.setattr(type(vectors), "collect", lambda self: calls.append(1) or collect(self))
    out, rounds = prototype_role_clustering(vectors, RoleScorer(roles))
    assert 1 < rounds < 20 and len(calls) == rounds
    found = {r.posting_id: r.cluster_role for r in collect(out)}
    assert found == {"p": "one", "q": "two", "r": "two", "s": None, "t": "two", None: "one"}
