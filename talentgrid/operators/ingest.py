"""Turning stored board payloads into raw postings.

Collectors keep what the boards returned: keyword-search replies and job
details (JSON), rendered pages (HTML) and URL lists.  Everything here is a
per-row projection over those tables built from Spark's JSON and regex
functions, plus two equi-joins (listing to detail, page to listing), so the
work spreads over the cluster and nothing runs in Python.

Static HTML has no CSS or scripts applied, so page text is an approximation
of what a browser renders: head, scripts, styles and comments are dropped,
block elements and ``<br>`` break lines, and other tags are removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentgrid.functions.text import empty_as_null, first_non_empty, strip_ws

BASE_104 = "https://www.board104.example"
BASE_CAKE = "https://www.cakejobs.example"
CAKE_HOST = "cakejobs.example"
LISTING_LIMIT = 20
LINK_LIMIT = 20

# Markers of bot-check and error pages in non-JSON bodies.
BLOCK_MARKERS = ("just a moment", "cloudflare", "cf-mitigated", "cf-chl")
# Page titles of bot-check pages, and markers anywhere in a page's HTML.
BLOCKED_TITLES = ("just a moment", "attention required")
BLOCKED_PAGE_MARKERS = ("cf-mitigated", "cf-chl")
BLOCKED_STATUSES = (403, 503)
# Headings of the pages that web servers send in place of the one asked for.
ERROR_HEADING = "(?i)^[45][0-9]{2} (bad request|unauthorized|forbidden|not found|gone|too many requests|internal server error|bad gateway|service unavailable|gateway time-?out)"

# Labels whose following element holds salary, location and experience.
LABEL_SALARY = "工作待遇"
LABEL_LOCATION = "上班地點"
LABEL_EXPERIENCE = "工作經歷"
# Substrings that make a 104 page line look like pay.
SALARY_TOKENS_104 = ("薪", "待遇", "NT$", "TWD")
# What makes a Cake page line look like pay: a currency right after a digit, or one of these words.
CURRENCIES = ("TWD", "NT$", "NTD", "新台幣")
PAY_WORDS = ("月薪", "年薪", "時薪", "面議", "negotiable")
# Known Taiwanese cities, and the extra place words recognised on Cake.
CITIES = ("台北", "新北", "桃園", "新竹", "台中", "台南", "高雄")
CAKE_PLACES = CITIES + ("Taipei", "Hsinchu", "Taichung", "Kaohsiung", "remote", "遠端")
CAKE_LOCATION_MAX_CHARS = 80
# Company-name markers and navigation labels skipped when reading a 104 header.
COMPANY_MARKERS = ("公司", "股份", "有限", "銀行", "科技", "集團", "Inc", "Ltd", "Co.")
NAV_LABELS = ("104人力銀行", "翻譯", "請選取語言")

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("jobNo", T.StringType()),
        T.StructField("link", T.StructType([T.StructField("job", T.StringType())])),
        T.StructField("job_id", T.StringType()),
        T.StructField("jobName", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("custName", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("salaryDesc", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("jobAddrNoDesc", T.StringType()),
        T.StructField("addressRegion", T.StringType()),
        T.StructField("periodDesc", T.StringType()),
    ]
)
SEARCH_BODY = T.StructType([T.StructField("data", T.StructType([T.StructField("list", T.ArrayType(T.StringType()))]))])
DETAIL_FIELDS = T.StructType(
    [
        T.StructField("jobDetail", T.StructType([T.StructField("jobDescription", T.StringType())])),
        T.StructField(
            "condition",
            T.StructType(
                [
                    T.StructField("other", T.StringType()),
                    T.StructField("specialty", T.ArrayType(T.StringType())),
                    T.StructField("skill", T.ArrayType(T.StringType())),
                    T.StructField("workExp", T.StringType()),
                ]
            ),
        ),
        T.StructField("salary", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)
LISTING_COLUMNS = ["source", "source_job_id", "url", "title", "company", "jd_text", "salary_raw", "location", "seniority_raw"]


# -- blocked payloads -----------------------------------------------------------
def _contains_any(col: Column, needles) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | (F.instr(col, n) > 0)
    return out


def is_json(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def response_blocked(status: Column, body: Column) -> Column:
    """A search or detail reply that is a bot check or an error."""
    markers = ~is_json(body) & _contains_any(F.lower(body), BLOCK_MARKERS)
    return F.coalesce(status.isin(*BLOCKED_STATUSES) | (status >= 400) | markers, F.lit(False))


def page_title(html: Column) -> Column:
    return F.regexp_extract(html, "(?is)<title\\b[^>]*>(.*?)</title>", 1)


def page_blocked(html: Column) -> Column:
    """A stored page that is a bot-check page (judged by its title and challenge markers)."""
    title = F.lower(page_title(html))
    return _contains_any(title, BLOCKED_TITLES) | _contains_any(F.lower(html), BLOCKED_PAGE_MARKERS)


def blocked_response_filter(search: DataFrame, detail: DataFrame, pages: DataFrame) -> DataFrame:
    """One flag per search reply, detail reply and stored page."""
    s = search.select(
        F.lit("search").alias("origin"), F.col("keyword_ord").cast("string").alias("ref"),
        response_blocked(F.col("status"), F.col("body")).alias("blocked"),
    )
    d = detail.select(
        F.lit("detail").alias("origin"), F.col("job_id").alias("ref"), response_blocked(F.col("status"), F.col("body")).alias("blocked")
    )
    p = pages.select(F.lit("page").alias("origin"), F.col("url").alias("ref"), page_blocked(F.col("html")).alias("blocked"))
    return s.unionByName(d).unionByName(p)


# -- search replies and listings --------------------------------------------------------
def flatten_search_results(search: DataFrame, limit: int | None = LISTING_LIMIT) -> DataFrame:
    """Listing items from keyword-search replies: the first ``limit`` of each reply, or all for None.

    Only status-200 replies whose body is JSON with an array at ``data.list``
    give items; ``item`` is the item's JSON text.
    """
    parsed = search.filter(F.col("status") == 200).select(
        "keyword", "keyword_ord", F.from_json("body", SEARCH_BODY).alias("b")
    )
    return parsed.select(
        "keyword",
        "keyword_ord",
        F.posexplode(F.col("b.data.list") if limit is None else F.slice("b.data.list", 1, limit)).alias("pos", "item"),
    ).filter(F.col("item").isNotNull())


def listing_fields(item: Column) -> Column:
    return F.from_json(item, ITEM_SCHEMA)


def _without_prefix(col: Column) -> Column:
    return F.when(col.startswith("job/"), F.substring(col, 5, 1 << 30)).otherwise(col)


def listing_job_id(it: Column) -> Column:
    """First non-empty of ``jobNo``, ``link.job``, ``job_id``, minus a leading ``job/``."""
    raw = first_non_empty(it["jobNo"], it["link"]["job"], it["job_id"])
    return _without_prefix(raw)


def listings_to_postings(items: DataFrame) -> DataFrame:
    """Raw 104 postings from listing items alone, with first-non-empty fallbacks."""
    it = F.col("_it")
    job_id = listing_job_id(it)
    title = F.coalesce(first_non_empty(it["jobName"], it["title"]), F.lit(""))
    df = items.withColumn("_it", listing_fields(F.col("item")))
    return df.select(
        F.lit("104").alias("source"),
        F.coalesce(empty_as_null(job_id), empty_as_null(title), F.lit("")).alias("source_job_id"),
        F.when(empty_as_null(job_id).isNotNull(), F.concat(F.lit(BASE_104 + "/job/"), job_id)).otherwise(F.lit("")).alias("url"),
        title.alias("title"),
        F.coalesce(first_non_empty(it["custName"], it["company"]), F.lit("")).alias("company"),
        F.coalesce(first_non_empty(it["description"], it["desc"]), title, F.lit("")).alias("jd_text"),
        F.coalesce(first_non_empty(it["salaryDesc"], it["salary"]), F.lit("")).alias("salary_raw"),
        F.coalesce(first_non_empty(it["jobAddrNoDesc"], it["addressRegion"]), F.lit("")).alias("location"),
        F.coalesce(first_non_empty(it["periodDesc"]), F.lit("")).alias("seniority_raw"),
    )


def detail_payloads(detail: DataFrame) -> DataFrame:
    """One detail per job id: among status-200 JSON-object replies, the greatest body.

    The payload is the ``data`` object when present, else the whole object.
    """
    objects = detail.filter((F.col("status") == 200) & F.col("body").rlike("^\\s*\\{")).filter(is_json(F.col("body")))
    best = objects.groupBy("job_id").agg(F.max("body").alias("body"))
    # Only an object holds the detail; a text or number under the key does not.
    has_data = F.coalesce(F.get_json_object("body", "$.data").startswith("{"), F.lit(False))
    payload = F.when(has_data, F.get_json_object("body", "$.data")).otherwise(F.col("body"))
    return best.select(F.col("job_id").alias("_d_job_id"), F.from_json(payload, DETAIL_FIELDS).alias("d"))


def detail_text(d: Column) -> Column:
    """Non-empty description parts joined by newlines."""
    parts = F.array(
        d["jobDetail"]["jobDescription"],
        d["condition"]["other"],
        F.array_join(F.coalesce(d["condition"]["specialty"], F.array().cast("array<string>")), " "),
        F.array_join(F.coalesce(d["condition"]["skill"], F.array().cast("array<string>")), " "),
    )
    return F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), "\n")


def merge_listing_details(items: DataFrame, detail: DataFrame) -> DataFrame:
    """Listings joined to their stored details, with assembled text and backfills.

    The join is an equi-join on job id: Spark broadcasts the details when they
    are small and otherwise shuffles both sides on the key.
    """
    df = items.withColumn("_it", listing_fields(F.col("item")))
    it = F.col("_it")
    df = df.withColumn("_job_id", listing_job_id(it))
    joined = df.join(detail_payloads(detail), F.col("_job_id") == F.col("_d_job_id"), "left")
    d = F.col("d")
    title = F.coalesce(first_non_empty(it["jobName"], it["title"]), F.lit(""))
    job_id = F.coalesce(F.col("_job_id"), F.lit(""))
    return joined.select(
        F.lit("104").alias("source"),
        job_id.alias("source_job_id"),
        F.when(job_id != "", F.concat(F.lit(BASE_104 + "/job/"), job_id)).otherwise(F.lit("")).alias("url"),
        title.alias("title"),
        F.coalesce(first_non_empty(it["custName"], it["company"]), F.lit("")).alias("company"),
        F.coalesce(first_non_empty(detail_text(d), it["description"], it["desc"]), F.lit("")).alias("jd_text"),
        F.coalesce(first_non_empty(it["salaryDesc"], it["salary"], d["salary"]), F.lit("")).alias("salary_raw"),
        F.coalesce(first_non_empty(it["jobAddrNoDesc"], it["addressRegion"], d["address"]), F.lit("")).alias("location"),
        F.coalesce(first_non_empty(it["periodDesc"], d["condition"]["workExp"]), F.lit("")).alias("seniority_raw"),
    )


# -- URLs ---------------------------------------------------------------------------
def board_base(source: Column) -> Column:
    return F.when(source == "cake", F.lit(BASE_CAKE)).otherwise(F.lit(BASE_104))


def canonical_url(url: Column, source: Column) -> Column:
    """Absolute job URL without its query string (fragments stay when no ``?`` precedes)."""
    u = strip_ws(url)
    absolute = (
        F.when(u.startswith("//"), F.concat(F.lit("https:"), u))
        .when(u.startswith("/"), F.concat(board_base(source), u))
        .when(u.rlike("^[A-Za-z][A-Za-z0-9+.\\-]*:"), u)
        .when(source == "cake", F.concat(F.lit(BASE_CAKE + "/"), u))
        .otherwise(u)
    )
    return F.substring_index(absolute, "?", 1)


def url_job_id(url: Column, source: Column) -> Column:
    """Board job id of a canonical URL.

    104: the last non-empty ``/``-separated segment.  Cake: the path after the
    host; ``companies/X/jobs/Y`` gives ``X/Y``, any other path its last part,
    and a foreign or pathless URL itself.
    """
    parts_104 = F.filter(F.split(url, "/"), lambda p: p != "")
    id_104 = F.coalesce(F.try_element_at(parts_104, F.lit(-1)), url)
    has_host = F.instr(url, CAKE_HOST) > 0
    after = F.substring(url, F.instr(url, CAKE_HOST) + len(CAKE_HOST), 1 << 30)
    parts = F.filter(F.split(after, "/"), lambda p: p != "")
    cake_pair = F.when(
        (F.size(parts) >= 4) & (F.try_element_at(parts, F.lit(1)) == "companies") & (F.try_element_at(parts, F.lit(3)) == "jobs"),
        F.concat(F.try_element_at(parts, F.lit(2)), F.lit("/"), F.try_element_at(parts, F.lit(4))),
    )
    id_cake = F.when(~has_host, url).otherwise(
        F.coalesce(cake_pair, F.try_element_at(parts, F.lit(-1)), url)
    )
    return F.when(source == "cake", id_cake).otherwise(id_104)


# -- HTML -----------------------------------------------------------------------------
_BLOCK_TAGS = "p|div|li|ul|ol|h[1-6]|tr|td|th|dt|dd|dl|section|article|header|footer|nav|main|table|tbody|thead|form|aside|blockquote|pre|title"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once and named once in the plan, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _named_character(name: Column) -> Column:
    """The character of a named entity of HTML, null if there is none.

    The names stand in one string, since a constant map of this size slows down planning.
    """
    names = {entity.removesuffix(";"): text for entity, text in html5.items() if entity.endswith(";")} | {"nbsp": " "}
    table = F.lit("".join(f"\1{entity}\2{text}" for entity, text in names.items()))
    key = F.concat(F.lit("\1"), name, F.lit("\2"))
    behind = F.call_function("substring_index", table, key, F.lit(-1))
    return F.when(F.call_function("locate", key, table) > 0, F.substring_index(behind, "\1", 1))


def html_entities(col: Column) -> Column:
    """Text with named and numbered entities replaced by their characters, each once.

    An entity ends with a semicolon.  Unknown names and impossible numbers stay as they are.
    """

    def decoded(part: Column, place: Column) -> Column:
        name = F.regexp_extract(part, "^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        digits = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(name.startswith("#"), F.substring(name, 2, 7))
        code = digits.cast("long")
        real = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        numbered = F.when(code == 160, " ").when(real, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        character = F.when(name.startswith("#"), numbered).when(name != "", _named_character(name))
        rest = F.substring(part, F.length(name) + 2, 1 << 30)
        return F.when(place == 0, part).otherwise(F.coalesce(F.concat(character, rest), F.concat(F.lit("&"), part)))

    return _once(col, lambda c: F.when(F.instr(c, "&") == 0, c).otherwise(F.array_join(F.transform(F.split(c, "&"), decoded), "")))


def html_to_text(html: Column) -> Column:
    """Approximate rendered text: one line per block, inline tags removed."""
    body = F.regexp_replace(html, "(?is)<head\\b.*?</head>|<script\\b.*?</script>|<style\\b.*?</style>|<!--.*?-->", "")
    broken = F.regexp_replace(body, f"(?is)<br\\s*/?>|</?(?:{_BLOCK_TAGS})\\b[^>]*>", "\n")
    return html_entities(F.regexp_replace(broken, "(?s)<[^>]*>", ""))


def text_lines(text: Column) -> Column:
    """Stripped, non-blank lines."""
    return F.filter(F.transform(F.split(text, "\\r?\\n|\\r"), lambda s: strip_ws(s)), lambda s: s != "")


def inner_text(fragment: Column) -> Column:
    """Text of an HTML fragment with lines joined by newlines."""
    return F.array_join(text_lines(html_to_text(fragment)), "\n")


def first_h1(html: Column) -> Column:
    return inner_text(F.regexp_extract(html, "(?is)<h1\\b[^>]*>(.*?)</h1>", 1))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Visible body text lines and the first ``h1`` of each stored job page."""
    job_pages = pages.filter(F.col("keyword_ord").isNull() & ~page_blocked(F.col("html")))
    lines = text_lines(html_to_text(F.col("html")))
    h1 = first_h1(F.col("html"))
    return job_pages.select(
        "url",
        "source",
        "fetched_at",
        lines.alias("lines"),
        h1.alias("h1"),
        F.when((F.col("source") == "104") & (h1 == ""), F.coalesce(F.try_element_at(lines, F.lit(1)), F.lit(""))).otherwise(h1).alias("title"),
        "html",
    )


def _anchor_texts(fragment: Column) -> Column:
    texts = F.regexp_extract_all(fragment, F.lit("(?is)<a\\b[^>]*>(.*?)</a>"), 1)
    return F.transform(texts, lambda t: inner_text(t))


#: Elements that hold nothing and have no end tag.
_EMPTY_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"


def inner_html(page: Column, start: str) -> Column:
    """What the first element with this start tag holds, elements of the same name inside it included.

    ``start`` is a pattern whose only group is the element's name.  An element without
    its end tag holds the rest of the page; ``""`` means that there is none.
    """

    def read(seen: Column, part: Column) -> Column:
        depth = seen["depth"] + F.when(part.startswith("</"), -1).otherwise(1)
        size = seen["size"] + F.when(depth == 0, 0).otherwise(F.length(part))
        return F.when(seen["depth"] == 0, seen).otherwise(F.struct(depth.alias("depth"), size.alias("size")))

    def first_element(parts: Column) -> Column:
        opened = F.struct(F.lit(1).alias("depth"), F.length(parts[0]).alias("size"))
        size = F.aggregate(F.slice(parts, 2, F.size(parts)), opened, read)["size"]
        return F.substring(F.array_join(parts, ""), F.lit(2), size - 1)

    def tagged_parts(page: Column) -> Column:
        name = F.regexp_extract(page, f"(?is){start}", 1)
        rest = F.concat(F.lit(" "), F.regexp_extract(page, f"(?is){start}(.*)", 2))
        # Every part but the first begins with a start or end tag of this name.
        return F.split(rest, F.concat(F.lit("(?i)(?=</?"), name, F.lit("[\\s/>])")))

    return _once(_once(page, tagged_parts), first_element)


def _block_with_class(html: Column, cls_regex: str) -> Column:
    name = f"(?!(?:{_EMPTY_TAGS})\\b)([a-z][a-z0-9]*)"
    return inner_html(html, f"<{name}\\b[^>]*class\\s*=\\s*[\"'][^\"'>]*{cls_regex}[^\"'>]*[\"'][^>]*>")


def company_candidates_104(html: Column) -> Column:
    header = inner_html(html, "<(header)\\b[^>]*>")
    lists = F.concat(
        _anchor_texts(header),
        _anchor_texts(_block_with_class(html, "job-header")),
        _anchor_texts(_block_with_class(html, "cust")),
    )
    return F.filter(
        lists,
        lambda t: (t != "") & ~t.isin(*NAV_LABELS) & F.exists(F.array(*[F.lit(m) for m in COMPANY_MARKERS]), lambda m: F.instr(t, m) > 0),
    )


def extract_company(html: Column, source: Column) -> Column:
    """Employer name: the first longest marked header link on 104; the first ``h2``,
    else the first company link, on Cake."""
    cands = company_candidates_104(html)
    indexed = F.transform(cands, lambda t, i: F.struct(F.length(t).alias("n"), (-i).alias("neg_pos"), t.alias("t")))
    best_104 = F.coalesce(F.array_max(indexed)["t"], F.lit(""))
    h2 = inner_text(F.regexp_extract(html, "(?is)<h2\\b[^>]*>(.*?)</h2>", 1))
    company_link = inner_text(
        F.regexp_extract(html, "(?is)<a\\b[^>]*href\\s*=\\s*[\"'][^\"']*/companies/[^\"']*[\"'][^>]*>(.*?)</a>", 1)
    )
    cake = F.when(h2 != "", h2).otherwise(company_link)
    return F.when(source == "cake", cake).otherwise(best_104)


def _first_line(fragment: Column) -> Column:
    return F.coalesce(F.try_element_at(text_lines(html_to_text(fragment)), F.lit(1)), F.lit(""))


def labelled_value(html: Column, label: str) -> Column:
    """First line of the element after a label: ``div + div``, then ``dt + dd``, then any pair in the job details.

    In the job details the label may stand among other words, and the value is the
    element that follows the one holding the label, whatever their names are.
    """
    div_pair = inner_html(html, f"<div\\b[^>]*>\\s*{label}\\s*</div>\\s*<(div)\\b[^>]*>")
    dt_dd = F.regexp_extract(
        html, f"(?is)<dt\\b[^>]*>\\s*{label}\\s*(?:</dt>)?\\s*<dd\\b[^>]*>(.*?)(?=<dt\\b|<dd\\b|</dd>|</dl>|$)", 1
    )
    details = _block_with_class(html, "job-detail")
    # Behind the label: the rest of its element with small parts such as icons, end tags, then the value.
    small_parts = "(?:[^<]++|<br\\b[^>]*>|<(?:i|b|em|span|small|sup)\\b[^>]*>[^<]*</[a-z]+>){0,9}"
    any_pair = inner_html(details, f"{label}{small_parts}(?:</[a-z][a-z0-9]*\\s*>[^<]*+){{1,9}}<([a-z][a-z0-9]*)\\b[^>]*>")
    values = F.transform(F.array(div_pair, dt_dd, any_pair), _first_line)
    return F.coalesce(F.try_element_at(F.filter(values, lambda v: v != ""), F.lit(1)), F.lit(""))


def extract_labelled_values(pages: DataFrame) -> DataFrame:
    """Salary, location and experience values that follow their labels on job pages."""
    job_pages = pages.filter(F.col("keyword_ord").isNull() & ~page_blocked(F.col("html")))
    return job_pages.select(
        "url",
        "source",
        labelled_value(F.col("html"), LABEL_SALARY).alias("salary"),
        labelled_value(F.col("html"), LABEL_LOCATION).alias("location"),
        labelled_value(F.col("html"), LABEL_EXPERIENCE).alias("experience"),
    )


def names_cake_pay(line: Column) -> Column:
    """Whether a line of a Cake page names an amount of money or a pay word."""
    amount = "[0-9],*\\s*\\+?\\s*(" + "|".join(c.replace("$", "\\$") for c in CURRENCIES) + ")"
    return line.rlike(f"(?i){amount}") | _contains_any(F.lower(line), PAY_WORDS) | line.rlike("(?i)TWD\\s*/\\s*月")


def salary_line(lines: Column, source: Column) -> Column:
    """First line that looks like pay (board-specific rules); ``""`` when none."""
    line_104 = F.try_element_at(F.filter(lines, lambda l: _contains_any(l, SALARY_TOKENS_104)), F.lit(1))
    line_cake = F.try_element_at(F.filter(lines, names_cake_pay), F.lit(1))
    return F.coalesce(F.when(source == "cake", line_cake).otherwise(line_104), F.lit(""))


def location_line(lines: Column, source: Column) -> Column:
    """First line naming a known place (on Cake: shorter than 80 characters)."""
    line_104 = F.try_element_at(F.filter(lines, lambda l: _contains_any(l, CITIES)), F.lit(1))
    line_cake = F.try_element_at(
        F.filter(lines, lambda l: (F.length(l) < CAKE_LOCATION_MAX_CHARS) & _contains_any(l, CAKE_PLACES)), F.lit(1)
    )
    return F.coalesce(F.when(source == "cake", line_cake).otherwise(line_104), F.lit(""))


def cake_salary_element(html: Column) -> Column:
    """Text of the first pay-looking element (spans with TWD or NT$, or a salary class)."""
    spans = F.regexp_extract_all(html, F.lit("(?is)<span\\b[^>]*>(.*?)</span>"), 1)
    texts = F.transform(spans, lambda s: inner_text(s))
    with_currency = F.filter(texts, lambda t: (F.instr(t, "TWD") > 0) | (F.instr(t, "NT$") > 0))
    classed = inner_text(_block_with_class(html, "salary"))
    cands = F.concat(with_currency, F.array(classed))
    return F.try_element_at(F.filter(cands, lambda t: (t != "") & names_cake_pay(t)), F.lit(1))


def job_links(html: Column, source: Column, limit: int | None = LINK_LIMIT) -> Column:
    """Job links of a search page in document order: first occurrences, the first ``limit`` or all for None."""
    hrefs = F.transform(
        F.regexp_extract_all(html, F.lit("(?is)<a\\s[^>]*?\\bhref\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s>'\"]+)"), 1),
        lambda h: html_entities(F.regexp_replace(h, "^[\"']|[\"']$", "")),
    )
    links_104 = F.array_distinct(
        F.transform(F.filter(hrefs, lambda h: F.instr(h, "/job/") > 0), lambda h: canonical_url(h, F.lit("104")))
    )
    links_cake = F.transform(
        F.array_distinct(F.filter(hrefs, lambda h: (F.instr(h, "/companies/") > 0) & (F.instr(h, "/jobs/") > 0))),
        lambda h: canonical_url(h, F.lit("cake")),
    )
    links = F.when(source == "cake", links_cake).otherwise(links_104)
    return links if limit is None else F.slice(links, 1, limit)


def harvest_job_links(pages: DataFrame, limit: int | None = LINK_LIMIT) -> DataFrame:
    """Job links found on stored search pages; blocked pages give none."""
    search = pages.filter(F.col("keyword_ord").isNotNull() & ~page_blocked(F.col("html")))
    return search.select(
        F.col("url").alias("page_url"),
        "source",
        "keyword_ord",
        F.posexplode(job_links(F.col("html"), F.col("source"), limit)).alias("pos", "url"),
    )


def raw_job_hrefs(pages: DataFrame) -> DataFrame:
    """Every job-link href of the stored search pages, as written (for canonicalization)."""
    search = pages.filter(F.col("keyword_ord").isNotNull() & ~page_blocked(F.col("html")))
    hrefs = F.transform(
        F.regexp_extract_all(F.col("html"), F.lit("(?is)<a\\s[^>]*?\\bhref\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s>'\"]+)"), 1),
        lambda h: html_entities(F.regexp_replace(h, "^[\"']|[\"']$", "")),
    )
    return search.select("source", F.explode(hrefs).alias("raw_url")).filter(
        F.when(
            F.col("source") == "cake", (F.instr("raw_url", "/companies/") > 0) & (F.instr("raw_url", "/jobs/") > 0)
        ).otherwise(F.instr("raw_url", "/job/") > 0)
    )


def dedup_links(links: DataFrame) -> DataFrame:
    """First sighting of each Cake link across keyword searches (smallest ord, pos, page)."""
    cake = links.filter(F.col("source") == "cake")
    best = cake.groupBy("url").agg(F.min(F.struct("keyword_ord", "pos", "page_url")).alias("m"))
    return best.select("url", "m.keyword_ord", "m.pos", "m.page_url")


def first_listing_per_job(items: DataFrame) -> DataFrame:
    """One listing per 104 job id: the earliest search (keyword order, then position)."""
    parsed = items.withColumn("_it", listing_fields(F.col("item"))).withColumn("_job_id", listing_job_id(F.col("_it")))
    best = parsed.filter(F.col("_job_id").isNotNull()).groupBy("_job_id").agg(
        F.min_by(F.col("_it"), F.struct("keyword_ord", "pos")).alias("listing")
    )
    return best.select(F.col("_job_id").alias("_l_job_id"), "listing")


def pages_to_postings(pages: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Raw postings from stored job pages, one for each, optionally backfilled from their listings.

    Precedence per field: the page's own element, then the listing, then a
    line of the page text that looks right for its board.  A listing
    description the page text lacks is appended to it.  Bot checks and error
    pages of web servers give no posting.
    """
    texts = extract_page_text(pages).filter(~F.col("h1").rlike(ERROR_HEADING))
    src, html, lines = F.col("source"), F.col("html"), F.col("lines")
    df = texts.withColumn("_job_id", url_job_id(canonical_url(F.col("url"), src), src)).withColumn("_body", F.array_join(lines, "\n"))
    if listings is not None:
        df = df.join(listings, (src == "104") & (F.col("_job_id") == F.col("_l_job_id")), "left")
        lst = F.col("listing")
        l_title, l_company = lst["jobName"], lst["custName"]
        l_desc = first_non_empty(lst["description"], lst["desc"])
        l_salary, l_location, l_period = lst["salaryDesc"], lst["jobAddrNoDesc"], lst["periodDesc"]
    else:
        l_title = l_company = l_desc = l_salary = l_location = l_period = F.lit(None).cast("string")
    body = F.col("_body")
    body = F.when(
        empty_as_null(l_desc).isNotNull() & (F.instr(body, F.coalesce(l_desc, F.lit(""))) == 0),
        strip_ws(F.concat(body, F.lit("\n"), l_desc)),
    ).otherwise(body)
    is_cake = src == "cake"
    own_salary = F.when(is_cake, F.coalesce(cake_salary_element(html), salary_line(lines, src))).otherwise(
        labelled_value(html, LABEL_SALARY)
    )
    own_location = F.when(is_cake, location_line(lines, src)).otherwise(labelled_value(html, LABEL_LOCATION))
    own_seniority = F.when(is_cake, F.lit("")).otherwise(labelled_value(html, LABEL_EXPERIENCE))
    body_lines = text_lines(body)
    return df.select(
        src.alias("source"),
        F.col("_job_id").alias("source_job_id"),
        F.col("url"),
        F.coalesce(first_non_empty(F.col("title"), l_title), F.lit("")).alias("title"),
        F.coalesce(first_non_empty(extract_company(html, src), l_company), F.lit("")).alias("company"),
        body.alias("jd_text"),
        F.coalesce(first_non_empty(own_salary, l_salary, salary_line(body_lines, src)), F.lit("")).alias("salary_raw"),
        F.coalesce(first_non_empty(own_location, l_location, location_line(body_lines, src)), F.lit("")).alias("location"),
        F.lit(None).cast("string").alias("posted_date"),
        F.coalesce(first_non_empty(own_seniority, l_period), F.lit("")).alias("seniority_raw"),
        F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetched_at"),
    )
