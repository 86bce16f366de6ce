"""Postings from stored job pages, on small pages made up for these tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from talentgrid.operators import ingest

FETCHED = datetime(2025, 3, 1, 8, tzinfo=timezone.utc)
PAGE_104 = """<html><head><title>x</title></head><body>
<header><h1>資料工程師</h1><a href="/">104人力銀行</a><a href="/company/1">晨光科技股份有限公司</a></header>
<div>工作待遇</div><div>月薪 50,000 元</div><dl><dt>上班地點</dt><dd>台北市信義區</dd></dl>
<p>建置資料管線</p></body></html>"""
PAGE_CAKE = """<html><body><h1>Data Engineer</h1><h2>Morning Light</h2>
<p>工作待遇</p><p>{pay}</p><p>Taipei</p></body></html>"""
ERROR = "<html><body><h1>503 Service Unavailable</h1></body></html>"


def postings(spark, *pages):
    rows = [(url, source, None, FETCHED, html) for url, source, html in pages]
    table = spark.createDataFrame(rows, "url string, source string, keyword_ord long, fetched_at timestamp, html string")
    return ingest.pages_to_postings(table).collect()


@pytest.mark.parametrize(
    ("text", "shown"),
    [
        ("caf&eacute; &amp; bar", "café & bar"),
        ("&#8364;50 &#x20AC;60 &#X1F642;", "€50 €60 🙂"),
        ("&amp;lt;b&amp;gt;", "&lt;b&gt;"),
        ("a&nbsp;b&#160;c", "a b c"),
        ("R&D, AT&T; &unknown; & &#0; &#xD800; &", "R&D, AT&T; &unknown; & &#0; &#xD800; &"),
        ("&hellip;&ldquo;資料&rdquo;", "…“資料”"),
        ("no entity", "no entity"),
        ("", ""),
    ],
)
def test_entities(spark, text, shown):
    table = spark.createDataFrame([(text,)], "t string")
    assert table.select(ingest.html_entities(F.col("t")).alias("t")).first().t == shown


def test_fields_of_a_104_page(spark):
    (row,) = postings(spark, ("https://www.board104.example/job/abc12?from=list", "104", PAGE_104))
    assert (row.source, row.source_job_id, row.title, row.company) == ("104", "abc12", "資料工程師", "晨光科技股份有限公司")
    assert (row.salary_raw, row.location) == ("月薪 50,000 元", "台北市信義區")
    assert "建置資料管線" in row.jd_text


def test_a_page_stored_twice_gives_two_postings(spark):
    page = ("https://www.board104.example/job/abc12", "104", PAGE_104)
    assert len(postings(spark, page, page)) == 2


def test_error_pages_give_no_posting(spark):
    assert postings(spark, ("https://www.board104.example/job/abc12", "104", ERROR)) == []


def test_a_label_alone_is_no_pay_on_cake(spark):
    url = "https://www.cakejobs.example/companies/morning/jobs/data-engineer"
    rows = postings(spark, (url, "cake", PAGE_CAKE.format(pay="")), (url, "cake", PAGE_CAKE.format(pay="60,000 ~ 80,000 TWD")))
    assert sorted((r.company, r.salary_raw, r.location) for r in rows) == [
        ("Morning Light", "", "Taipei"),
        ("Morning Light", "60,000 ~ 80,000 TWD", "Taipei"),
    ]


@pytest.mark.parametrize(
    ("line", "is_pay"),
    [
        ("60,000 TWD", True),
        ("40000至50000+ nt$", True),
        ("1,200,000, 新台幣", True),
        ("Negotiable", True),
        ("薪資面議", True),
        ("twd / 月", True),
        ("TWD 60,000", False),
        ("工作待遇", False),
        ("3 years, NTU graduate", False),
        ("", False),
    ],
)
def test_pay_lines_of_cake_pages(spark, line, is_pay):
    table = spark.createDataFrame([(["intro", line],)], "lines array<string>")
    (row,) = table.select(ingest.salary_line(F.col("lines"), F.lit("cake")).alias("found")).collect()
    assert row.found == (line if is_pay else "")


@pytest.mark.parametrize(
    ("page", "held"),
    [
        ("<p>a</p><div id=x>1<div>2<div>3</div></div>4</div>5", "1<div>2<div>3</div></div>4"),
        ("<DIV>1<Div>2</DIV>3</div>4", "1<Div>2</DIV>3"),
        ("<div>1<divider>2</divider></div>3", "1<divider>2</divider>"),
        ("<div></div>1", ""),
        ("<div>1<div>2</div>", "1<div>2</div>"),
        ("<p>no such element</p>", ""),
        ("", ""),
    ],
)
def test_elements_end_with_their_own_end_tag(spark, page, held):
    table = spark.createDataFrame([(page,)], "html string")
    assert table.select(ingest.inner_html(F.col("html"), "<(div)\\b[^>]*>").alias("held")).first().held == held


@pytest.mark.parametrize(
    "html",
    [
        "<header><a>晨光科技</a><header><a>首頁</a></header><a>晨光科技股份有限公司</a></header>",
        "<div class='job-header x'><div><a>晨光科技</a></div><div><a>晨光科技股份有限公司</a></div></div>",
        "<img class='cust-logo'><a>別家很長很長很長的股份有限公司</a><div class=\"cust\"><div></div><a>晨光科技股份有限公司</a></div>",
    ],
)
def test_company_links_behind_nested_blocks(spark, html):
    table = spark.createDataFrame([(html,)], "html string")
    assert table.select(ingest.extract_company(F.col("html"), F.lit("104")).alias("c")).first().c == "晨光科技股份有限公司"


@pytest.mark.parametrize(
    ("html", "value"),
    [
        ("<div>工作待遇</div><div><div></div><div>月薪 50,000 元<br>含津貼</div></div>", "月薪 50,000 元"),
        ("<dl><dt>工作待遇</dt><dd>待遇面議</dd></dl>", "待遇面議"),
        ("<div class='job-detail'><h3>工作待遇</h3><p>時薪 200 元</p></div>", "時薪 200 元"),
        ("<div class='job-detail'><div><h3>工作待遇：<i></i></h3></div><p><b>年薪</b> 90 萬</p></div>", "年薪 90 萬"),
        ("<div class='job-detail'><p>工作待遇優</p></div><p>頁尾</p>", ""),
        ("<h3>工作待遇</h3><p>不在職務說明內</p>", ""),
        ("<div>工作待遇</div><div> </div><dl><dt>工作待遇<dd>月薪 4 萬</dl>", "月薪 4 萬"),
    ],
)
def test_values_behind_their_label(spark, html, value):
    table = spark.createDataFrame([(html,)], "html string")
    assert table.select(ingest.labelled_value(F.col("html"), ingest.LABEL_SALARY).alias("v")).first().v == value
