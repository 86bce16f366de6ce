"""Rule cases on small rows built here, including odd and boundary rows."""

import pytest
from pyspark.sql import functions as F

from talentgrid.functions.matching import RoleScorer, RoleSpec, SkillMatcher, SkillSpec, posting_text
from talentgrid.functions.pay import monthly_point, salary_struct, seniority_years
from talentgrid.operators.validation import validate_postings, validation_report

SALARY_CASES = [
    # (text, known, period, monthly_min, monthly_max, point)
    ("面議", False, "unknown", None, None, None),
    ("月薪 40,000~60,000 元", True, "monthly", 40000.0, 60000.0, 50000.0),
    ("年薪 1,200,000 元", True, "yearly", 100000.0, 100000.0, 100000.0),
    ("月薪 55000元以上", True, "monthly", 55000.0, None, 55000.0),
    ("時薪 250 元", True, "hourly", 44000.0, 44000.0, 44000.0),
    ("600,000 ~ 840,000 TWD / 年", True, "yearly", 50000.0, 70000.0, 60000.0),
    ("45，000至65，000", True, "monthly", 45000.0, 65000.0, 55000.0),
    ("48,000+ TWD / 月", True, "monthly", 48000.0, 48000.0, 48000.0),
    ("待遇面議 40,000 以上", False, "unknown", None, None, None),
    ("年薪優渥", False, "unknown", None, None, None),
    ("月薪 50,000～70,000", True, "monthly", 50000.0, 50000.0, 50000.0),
    ("月薪 4萬~6萬", True, "monthly", 4.0, 6.0, 5.0),
    ("Annual 960000", True, "monthly", 960000.0, 960000.0, 960000.0),
    ("70000-50000", True, "monthly", 70000.0, 50000.0, 60000.0),
    ("月薪 ５００００", True, "monthly", 50000.0, 50000.0, 50000.0),
    ("", False, "unknown", None, None, None),
    (None, False, "unknown", None, None, None),
    ("   ", False, "unknown", None, None, None),
]


def test_salary_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in SALARY_CASES], "salary_raw string")
    out = df.select(salary_struct(F.col("salary_raw")).alias("s")).select(
        "s.*", monthly_point(F.col("s.monthly_min"), F.col("s.monthly_max")).alias("point")
    )
    got = [(r.salary_known, r.period, r.monthly_min, r.monthly_max, r.point) for r in out.collect()]
    assert got == [tuple(c[1:]) for c in SALARY_CASES]


@pytest.mark.parametrize(
    "text,years",
    [("2年以上", 2), ("10 年", 10), ("1-3年", 3), ("不拘", None), ("3 years", None), ("", None), (None, None), ("２年以上", 2), ("5　年", 5)],
)
def test_seniority_cases(spark, text, years):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(seniority_years(F.col("s")).alias("y")).first().y == years


def _matcher():
    specs = [
        SkillSpec("python", "Python", 1, False, ("python", "python3"), False),
        SkillSpec("sql", "SQL", 1, False, ("sql",), False),
        SkillSpec("r_lang", "R", 1, False, ("r",), False),
        SkillSpec("java", "Java", 1, False, ("java",), False),
        SkillSpec("mysql", "MySQL", 2, False, ("mysql",), False),
        SkillSpec("rag", "RAG", 5, True, ("rag",), False),
        SkillSpec("llm", "Large Language Models", 5, True, ("llm", "大型語言模型"), True),
        SkillSpec("model_apis", "Model APIs", 5, True, ("llm api", "azure openai"), False),
        SkillSpec("azure", "Azure", 7, False, ("azure",), False),
    ]
    return SkillMatcher(specs)


SKILL_CASES = [
    ("MySQL", ["mysql"]),
    ("會SQL者", ["sql"]),
    ("JavaScript", []),
    ("R&D", ["r_lang"]),
    ("Azure OpenAI", ["model_apis", "azure"]),
    ("RAG", ["rag"]),
    ("LLM", []),
    ("skills: LLMs", []),
    ("skills" + " " * 154 + "LLM", ["llm"]),
    ("skills" + " " * 155 + "LLM", []),
    ("LLM" + " " * 154 + "skills", ["llm"]),
    ("LLM" + " " * 155 + "skills", []),
    ("熟悉\n大型語言模型", ["llm"]),
    ("my_sql python3", ["python", "sql"]),
    ("經驗: 😀 llm", ["llm"]),
    ("", []),
]


def test_skill_cases(spark):
    m = _matcher()
    df = spark.createDataFrame([(t,) for t, _ in SKILL_CASES], "jd string")
    text = posting_text(F.lit(""), F.col("jd"))
    got = [
        [s.skill_id for s in r.s]
        for r in df.select(text.alias("t")).select(F.expr(m.skills_sql("t")).alias("s")).collect()
    ]
    assert got == [want for _, want in SKILL_CASES]


def test_cue_overlapping_alias_is_found(spark):
    # A gated alias that ends where a cue begins, and one containing a cue.
    specs = [
        SkillSpec("a", "A", 1, False, ("needs",), True),
        SkillSpec("b", "B", 1, False, ("expert skills",), True),
    ]
    m = SkillMatcher(specs, cues=("skills", "sample"))
    df = spark.createDataFrame([("needsample",), ("expert skills",), ("needs",)], "t string")
    got = [[s.skill_id for s in r.s] for r in df.select(F.expr(m.skills_sql("t")).alias("s")).collect()]
    assert got == [[], ["b"], []]


def _scorer():
    roles = [
        RoleSpec("data_engineer", True, ("data engineer",), ("sql", "spark"), ("python",), 1, 1, "Data Engineer"),
        RoleSpec("data_scientist", True, ("data scientist",), ("statistics", "python"), ("sql",), 2, 3, "Data Scientist"),
        RoleSpec("data_analyst", True, ("data analyst",), ("sql", "statistics"), (), 3, 2, "Data Analyst"),
        RoleSpec("algorithm_engineer", True, (), ("statistics",), (), 5, 5, "Algorithm Engineer"),
        RoleSpec("ai_engineer", True, ("ai engineer",), (), ("python", "fastapi", "docker"), 6, 6, "AI Engineer"),
        RoleSpec("backend", False, ("backend",), (), ("redis",), 7, 7, "Backend Control"),
        RoleSpec("other", False, (), (), (), 8, 8, "Other"),
    ]
    return RoleScorer(roles)


@pytest.mark.parametrize(
    "title,skills,role",
    [
        ("Data Engineer", [], "other"),
        ("Backend", ["redis"], "other"),
        ("", ["python"], "data_scientist"),
        ("", ["sql"], "data_engineer"),
        ("", ["statistics"], "data_scientist"),
        ("Data Analyst", ["sql"], "data_analyst"),
        ("AI Engineer", ["python", "fastapi", "docker"], "ai_engineer"),
        (None, [], "other"),
    ],
)
def test_role_cases(spark, title, skills, role):
    sc = _scorer()
    df = spark.createDataFrame([(title, skills)], "title string, ids array<string>")
    best = sc.best(sc.scores(F.col("ids"), F.lower(F.coalesce("title", F.lit("")))))
    got, _ = sc.classify(best)
    assert df.select(got.alias("r")).first().r == role


def test_validation_modes(spark):
    # Made-up rows for the test: one valid, the rest each break one rule.
    rows = [
        ("104", "a1", "2026-01-05", "2026-01-05T10:00:00+08:00"),
        ("CAKE", "a2", None, None),
        ("104", "", None, None),
        ("cake", "a4", "2026-02-30", None),
        ("cake", "a5", "2026/01/05", None),
        ("other", "a6", " ", "not-a-time"),
        (None, None, None, None),
    ]
    cols = "source string, source_job_id string, posted_date string, fetched_at string"
    raw = spark.createDataFrame(rows, cols)
    out = validate_postings(raw, "quarantine")
    valid = out.valid.collect()
    assert [r.posting_id for r in valid] == ["104:a1"]
    assert out.rejected.count() == 6
    report = {(r.source, r.reason): r.n_rows for r in validation_report(raw).collect()}
    assert report[("CAKE", "bad_source")] == 1
    assert report[("104", "missing_id")] == 1
    assert report[("cake", "bad_posted_date")] == 2
    assert report[("other", "bad_fetched_at")] == 1
    assert report[(None, "bad_source")] == 1 and report[(None, "missing_id")] == 1
    with pytest.raises(Exception):
        validate_postings(raw, "strict").valid.collect()
    assert validate_postings(raw.limit(1), "strict").valid.count() == 1


def test_instant_converted_to_utc(spark):
    raw = spark.createDataFrame(
        [("104", "x", None, "2026-01-05T10:00:00+08:00"), ("104", "y", None, "2026-01-05T02:00:00"), ("104", "z", None, "2026-01-05T02:00:00Z")],
        "source string, source_job_id string, posted_date string, fetched_at string",
    )
    micros = {r.posting_id: r.m for r in validate_postings(raw).valid.select("posting_id", F.unix_micros("fetched_at").alias("m")).collect()}
    assert micros["104:x"] == micros["104:y"] == micros["104:z"]
