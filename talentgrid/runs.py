"""Ready-made reports over a corpus folder.

Each function takes a SparkSession and the folder holding the corpus tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.  They are the entry
points a data team schedules; the operators they compose live in
``talentgrid.operators``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.corpus import CorpusJobs
from talentgrid.functions.pay import salary_struct, seniority_years
from talentgrid.functions.pay import monthly_point as _monthly_point
from talentgrid.operators import analytics, curriculum, ingest, insights, lifetimes, pay_effects, role_models, vacancies
from talentgrid.operators import dimensions as dims
from talentgrid.operators import marts
from talentgrid.operators.enrich import explode_posting_skills, flatten_postings
from talentgrid.operators import events as events_ops
from talentgrid.operators.validation import Validated, rejected_rows, validate_postings
from talentgrid.plans import batch, collection, reports
from talentgrid.schemas import RAW_FIELDS
from talentgrid.session import work_dir
from talentgrid.sources import postings_io
from talentgrid.sources.history import PostingHistory
from talentgrid.sources.stage import staged
from talentgrid.sources.tables import spread, table_path
from talentgrid.sources.upsert import PostingStateTable
from talentgrid.streaming import jobs as streams
from talentgrid.operators.validation import validation_report as _validation_report


# -- dimensions ---------------------------------------------------------------
def skill_dimension(spark: SparkSession, root: str, facet: int | None = None) -> DataFrame:
    """Effective skill dimension with inherited AI-era flags."""
    c = CorpusJobs(spark, root)
    return dims.skill_dim(c.tables.skill_taxonomy, c.tables.skill_facets, facet).drop("first_ord")


def alias_table(spark: SparkSession, root: str) -> DataFrame:
    """Effective match aliases, one row per skill and alias."""
    return dims.alias_table(CorpusJobs(spark, root).skills)


def role_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Role prototypes with lower-cased title keywords."""
    return CorpusJobs(spark, root).roles.orderBy("priority")


def role_skill_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weighted role-skill rows (core 2, supporting 1, both 3)."""
    return dims.role_skill_weights(CorpusJobs(spark, root).tables.role_prototypes)


def syllabus_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct taught skills per syllabus with target role."""
    return dims.syllabus_dim(CorpusJobs(spark, root).tables.syllabi)


# -- validation and parsing -------------------------------------------------------
def _valid_part(checked: Validated, spark: SparkSession, rejected_path: str | None) -> DataFrame:
    checked.rejected.write.mode("errorifexists").parquet(rejected_path or _run_dir(spark, "rejected_postings"))
    return checked.valid


def posting_validation(spark: SparkSession, root: str, mode: str = "quarantine", rejected_path: str | None = None) -> DataFrame:
    """Valid, typed postings.  Invalid rows go to a new table with their reasons, or fail the load in strict mode."""
    return _valid_part(validate_postings(CorpusJobs(spark, root).tables.raw_postings, mode), spark, rejected_path)


def rejected_postings(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Every invalid posting of the batch and the event log, as stored and with all reasons, from a table of their own."""
    batch_rows = rejected_rows(CorpusJobs(spark, root).tables.raw_postings, "batch")
    logged = rejected_rows(postings_io.replay_events(spark, table_path(root, "posting_events"), fmt="parquet"), "log")
    path = rejected_path or _run_dir(spark, "rejected_postings")
    batch_rows.unionByName(logged).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw postings counted per source value and reason."""
    return _validation_report(CorpusJobs(spark, root).tables.raw_postings)


def salary_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Period, raw bounds, monthly bounds and monthly point of every posting's pay."""
    raw = CorpusJobs(spark, root).tables.raw_postings
    s = raw.select(salary_struct(F.col("salary_raw")).alias("s"), "salary_raw")
    return s.select(
        "salary_raw",
        F.col("s.salary_known").alias("salary_known"),
        F.col("s.period").alias("salary_period"),
        F.col("s.amount_min").alias("amount_min"),
        F.col("s.amount_max").alias("amount_max"),
        F.col("s.monthly_min").alias("monthly_min"),
        F.col("s.monthly_max").alias("monthly_max"),
        _monthly_point(F.col("s.monthly_min"), F.col("s.monthly_max")).alias("monthly_point"),
    )


def seniority_parse(spark: SparkSession, root: str) -> DataFrame:
    """Required years of experience from free-text seniority."""
    raw = CorpusJobs(spark, root).tables.raw_postings
    return raw.select("seniority_raw", seniority_years(F.col("seniority_raw")).alias("seniority_years"))


# -- enrichment -------------------------------------------------------------------
def skill_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Canonical skills of every valid posting."""
    c = CorpusJobs(spark, root)
    return c.enricher.tag_skills(c.valid).select("posting_id", "skills")


def skill_profile(spark: SparkSession, root: str) -> DataFrame:
    """AI-inflected flag, distinct facets and skill count per posting."""
    c = CorpusJobs(spark, root)
    tagged = c.enricher.skill_profile(c.enricher.tag_skills(c.valid))
    return tagged.select("posting_id", "ai_inflected", "facets_present", F.col("skill_count").cast("int"))


def role_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score of every posting against every scored role."""
    c = CorpusJobs(spark, root)
    scored = c.enricher.role_scores(c.enricher.tag_skills(c.valid))
    # A plain inline would filter by the size of its array first, and run the tagger for every role to know it.
    return scored.select("posting_id", F.inline_outer("role_scores")).select("posting_id", "role", "score")


def role_classification(spark: SparkSession, root: str) -> DataFrame:
    """Best role per posting (or the unscored role below the floor) with its cluster flag."""
    c = CorpusJobs(spark, root)
    e = c.enricher
    return e.classify(e.role_scores(e.tag_skills(c.valid))).select("posting_id", "role", "role_score", "in_cluster")


def posting_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Nested normalized postings."""
    return CorpusJobs(spark, root).normalized_lazy()


def flat_postings(spark: SparkSession, root: str) -> DataFrame:
    """Flat postings with joined skill strings and lifted pay fields."""
    return flatten_postings(CorpusJobs(spark, root).normalized_lazy())


def posting_skill_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per posting and tagged skill."""
    return explode_posting_skills(CorpusJobs(spark, root).normalized_lazy())


# -- marts --------------------------------------------------------------------------
def role_ai_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Per role: postings, AI-inflected postings and their share."""
    c = CorpusJobs(spark, root)
    return marts.role_ai_penetration(c.flat_lazy, c.roles)


def ai_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per role and AI group: counts, exact median monthly pay and mean skill count."""
    c = CorpusJobs(spark, root)
    return marts.ai_premium(c.flat, c.roles)


def role_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per role and skill: postings naming the skill and their share of the role."""
    c = CorpusJobs(spark, root)
    return marts.role_skill_demand(c.flat, c.facts, c.roles)



# -- answers from the marts ---------------------------------------------------------
def _pivot(c: CorpusJobs) -> DataFrame:
    return insights.premium_pivot(marts.ai_premium(c.flat, c.roles), c.roles)


def premium_pivot(spark: SparkSession, root: str) -> DataFrame:
    """AI and non-AI median pay and salaried sample sizes for every analysis role."""
    return _pivot(CorpusJobs(spark, root))


def premium_delta(spark: SparkSession, root: str, band: float = 5.0, min_n: int = 10) -> DataFrame:
    """Percent gap of AI over non-AI median pay, verdict and small-sample flag."""
    return insights.premium_delta(_pivot(CorpusJobs(spark, root)), band, min_n)


def role_headline(spark: SparkSession, root: str) -> DataFrame:
    """Per analysis role: size, AI share, medians and a one-line summary."""
    c = CorpusJobs(spark, root)
    return insights.role_headline(marts.role_ai_penetration(c.flat, c.roles), _pivot(c))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid postings per source plus the total."""
    return insights.source_counts(CorpusJobs(spark, root).valid)


def available_roles(spark: SparkSession, root: str) -> DataFrame:
    """Analysis roles that have postings, with the default choice marked."""
    # Reads the written postings: a role join over the lazy projection would
    # be pushed below it and copy the tagging expression into the join.
    c = CorpusJobs(spark, root)
    return insights.available_roles(c.flat, c.roles)


def penetration_context(spark: SparkSession, root: str, focus: str = "data_engineer") -> DataFrame:
    """AI share in percent for the analysis roles, with a focus role flagged."""
    c = CorpusJobs(spark, root)
    return insights.penetration_context(marts.role_ai_penetration(c.flat, c.roles), c.roles, focus)


def _demand(c: CorpusJobs) -> DataFrame:
    return marts.role_skill_demand(c.flat, c.facts, c.roles)


def top_skills(spark: SparkSession, root: str, k: int = 15, role: str | None = None) -> DataFrame:
    """Most-demanded skills per role."""
    return insights.top_skills(_demand(CorpusJobs(spark, root)), k, role)


def top_skills_stratified(spark: SparkSession, root: str, n_foundational: int = 10, n_ai: int = 5) -> DataFrame:
    """Per role, top foundational skills together with top AI-era skills."""
    return insights.top_skills_stratified(_demand(CorpusJobs(spark, root)), n_foundational, n_ai)


def showcase_postings(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Example postings per role for display."""
    return insights.showcase_postings(CorpusJobs(spark, root).flat_lazy, k)


def _gap(c: CorpusJobs) -> DataFrame:
    return insights.curriculum_gap(insights.top_skills_stratified(_demand(c)), dims.syllabus_dim(c.tables.syllabi))


def curriculum_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each syllabus's target-role top skills, flagged taught or not."""
    return _gap(CorpusJobs(spark, root))


def curriculum_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per syllabus: taught totals, coverage per stratum, biggest untaught AI skill."""
    c = CorpusJobs(spark, root)
    return insights.curriculum_gap_summary(_gap(c), dims.syllabus_dim(c.tables.syllabi))


def curriculum_additions(spark: SparkSession, root: str, additions: int = curriculum.ADDITIONS) -> DataFrame:
    """The next skills each syllabus should add to meet all demands of the most postings."""
    c = CorpusJobs(spark, root)
    return curriculum.curriculum_additions(c.normalized, dims.syllabus_dim(c.tables.syllabi), additions)


# -- corpus analytics ---------------------------------------------------------------
def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """AI share of cluster roles vs the control group, and salary coverage per source."""
    c = CorpusJobs(spark, root)
    return analytics.corpus_summary(c.flat_lazy, c.roles)


def source_role_mix(spark: SparkSession, root: str) -> DataFrame:
    """Postings per source and role with the role's share of the source."""
    return analytics.source_role_mix(CorpusJobs(spark, root).flat_lazy)


def taxonomy_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of postings tagged with nothing, per source and role."""
    return analytics.taxonomy_coverage(CorpusJobs(spark, root).flat_lazy)


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Postings pairing each AI-era skill with each foundational skill, per role."""
    return analytics.skill_cooccurrence(CorpusJobs(spark, root).normalized)


def skill_bundle_mining(spark: SparkSession, root: str, min_support: float = 0.05) -> DataFrame:
    """Frequent skill bundles of size two or three per role."""
    return analytics.skill_bundle_mining(CorpusJobs(spark, root).normalized, min_support)


def skill_salary_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median monthly pay of postings asking for each skill, per role."""
    return analytics.skill_salary_median(CorpusJobs(spark, root).normalized)


def skill_pay_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each skill adds to pay with role, seniority and other skills held fixed."""
    return pay_effects.skill_pay_effects(CorpusJobs(spark, root).flat)


def seniority_salary_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact median monthly pay by role, AI group and required years."""
    return analytics.seniority_salary_curve(CorpusJobs(spark, root).flat)


def salary_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median monthly pay per role and AI group."""
    return analytics.salary_median_approx(CorpusJobs(spark, root).flat)


def alias_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Postings each alias matches (no context gate), for taxonomy curation."""
    c = CorpusJobs(spark, root)
    return analytics.alias_hit_counts(c.valid, c.enricher.matcher)


def gated_skill_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose gated skill mention was dropped for lack of a requirement cue."""
    c = CorpusJobs(spark, root)
    return analytics.gated_skill_rejections(c.valid, c.enricher.matcher)


# -- event log ----------------------------------------------------------------------
# Reference SQL (DuckDB) for ``source_union`` over the stored tables.
RAW_BATCH_UNION_SQL = (
    "SELECT 'snapshot' AS origin, "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in RAW_FIELDS)
    + " FROM raw_postings UNION ALL SELECT 'events' AS origin, "
    + ", ".join(f"CAST(posting.{c} AS VARCHAR) AS {c}" for c in RAW_FIELDS)
    + " FROM posting_events"
)


def source_union(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot batch and the event log's postings as one raw batch (union all)."""
    t = CorpusJobs(spark, root).tables
    snap = t.raw_postings.select(F.lit("snapshot").alias("origin"), *[F.col(c).cast("string") for c in RAW_FIELDS])
    logged = t.posting_events.select(
        F.lit("events").alias("origin"), *[F.col(f"posting.{c}").cast("string").alias(c) for c in RAW_FIELDS]
    )
    return snap.unionByName(logged)


def event_log_replay(spark: SparkSession, root: str, mode: str = "quarantine", rejected_path: str | None = None) -> DataFrame:
    """Every valid event of the log as a typed raw posting (no dedup); the others go to a new table with their reasons."""
    replayed = postings_io.replay_events(spark, table_path(root, "posting_events"), fmt="parquet")
    return _valid_part(validate_postings(spread(replayed).drop("event_time"), mode), spark, rejected_path)


def latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid version of every posting in the event log."""
    return events_ops.latest_postings(spread(CorpusJobs(spark, root).tables.posting_events))


def current_postings_upsert(spark: SparkSession, root: str, table_path_: str | None = None) -> DataFrame:
    """Merge the event log into a persistent current-postings table and read it back."""
    path = table_path_ or f"{work_dir(spark)}/current_postings-{uuid.uuid4().hex}"
    table = PostingStateTable(spark, path)
    table.merge(events_ops.valid_events(spread(CorpusJobs(spark, root).tables.posting_events)), "posting_events")
    return events_ops.current_postings(table.read())


def skill_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly skill share per role with the change from the previous week."""
    c = CorpusJobs(spark, root)
    weekly = events_ops.weekly_latest(spread(c.tables.posting_events))
    normalized = staged(c.enricher.normalize(weekly, keep=("week_start",)), "weekly_normalized")
    return events_ops.skill_trend(normalized)


def posting_version_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every version of every posting with the time it was in force, from a table that later logs extend."""
    history = PostingHistory(spark, table or _run_dir(spark, "posting_history"))
    history.merge(events_ops.valid_events(spread(CorpusJobs(spark, root).tables.posting_events)), "posting_events")
    return history.read()


def duplicate_vacancies(spark: SparkSession, root: str, alike: int = vacancies.ALIKE) -> DataFrame:
    """Which postings advertise the same vacancy, so that demand isn't counted twice."""
    return vacancies.duplicate_vacancies(latest_postings(spark, root), alike)


def posting_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, days advertised and re-posts of every posting in the log."""
    return lifetimes.posting_lifetime(CorpusJobs(spark, root).event_postings())


def role_fill_time(spark: SparkSession, root: str, silence: timedelta = lifetimes.SILENCE) -> DataFrame:
    """How long each role's postings stay open, allowing for those that still are."""
    c = CorpusJobs(spark, root)
    latest = events_ops.latest_postings(spread(c.tables.posting_events))
    e = c.enricher
    roles = staged(e.classify(e.role_scores(e.tag_skills(latest))).select("posting_id", "role"), "posting_roles")
    return lifetimes.role_fill_time(posting_lifetime(spark, root), roles, silence)


def distinct_postings_approx(spark: SparkSession, root: str) -> DataFrame:
    """Event counts and approximate distinct postings per company."""
    return events_ops.distinct_postings_approx(CorpusJobs(spark, root).tables.posting_events)


def url_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """URLs of the stored URL list, blanks and comments dropped, in file order."""
    return postings_io.scan_url_list(CorpusJobs(spark, root).tables.url_lines)


# -- continuous jobs ------------------------------------------------------------------
def _stream_paths(spark: SparkSession, name: str) -> streams.StreamPaths:
    return streams.StreamPaths(f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex}")


def _event_stream(spark: SparkSession, root: str) -> DataFrame:
    events = CorpusJobs(spark, root).tables.posting_events
    return postings_io.stream_table(spark, table_path(root, "posting_events"), events.schema)


def streaming_normalized_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event log through normalization into an append-only fact table."""
    c = CorpusJobs(spark, root)
    paths = _stream_paths(spark, "normalized_append")
    streams.normalized_append(_event_stream(spark, root), c.enricher, paths)
    return spark.read.parquet(paths.output).select(
        "event_time", "posting_id", "source", "role", "ai_inflected", "skill_ids", "salary_known", "monthly_point", "seniority_years"
    )


def streaming_latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """Keep a current-postings table up to date from the event stream."""
    paths = _stream_paths(spark, "latest_postings")
    table = PostingStateTable(spark, paths.table("current"))
    streams.latest_postings_upsert(_event_stream(spark, root), table, paths)
    current = table.read().select("posting_id", F.col("latest.t").alias("event_time"), "latest.raw.*")
    return current.select(
        "posting_id",
        "event_time",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "company", "salary_raw", "jd_text")],
    )


def streaming_window_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Skill mentions per role in daily event-time windows of the stream."""
    c = CorpusJobs(spark, root)
    paths = _stream_paths(spark, "window_skill_counts")
    streams.window_skill_counts(_event_stream(spark, root), c.enricher, paths)
    return streams.read_window_skill_counts(spark, paths)


def streaming_event_dedup_watermark(spark: SparkSession, root: str, horizon: timedelta = timedelta(days=7)) -> DataFrame:
    """Sightings of the event stream without repeats of a posting within a time horizon."""
    paths = _stream_paths(spark, "event_dedup")
    streams.collect_sightings(_event_stream(spark, root), paths)
    return streams.read_first_sightings(spark, paths, horizon)


def streaming_role_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Per-role AI penetration kept current from the stream."""
    c = CorpusJobs(spark, root)
    paths = _stream_paths(spark, "role_penetration")
    streams.role_penetration(_event_stream(spark, root), c.enricher, paths)
    return streams.read_role_penetration(spark, paths, c.roles)


def streaming_marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Continuously normalized facts with all three marts refreshed per batch."""
    c = CorpusJobs(spark, root)
    paths = _stream_paths(spark, "marts_refresh")
    streams.marts_refresh(_event_stream(spark, root), c.enricher, c.roles, paths)
    return spark.read.parquet(paths.table("role_skill_demand"))


# -- collection from stored payloads --------------------------------------------------
def blocked_response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bot-check and error flags for every search reply, detail reply and stored page."""
    t = CorpusJobs(spark, root).tables
    return ingest.blocked_response_filter(t.search_responses, t.detail_responses, t.stored_pages)


def search_result_flatten(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Listing items of the stored keyword-search replies."""
    return ingest.flatten_search_results(CorpusJobs(spark, root).tables.search_responses, limit)


def listing_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings from listing items alone."""
    items = ingest.flatten_search_results(CorpusJobs(spark, root).tables.search_responses)
    return ingest.listings_to_postings(items)


def listing_detail_merge(spark: SparkSession, root: str) -> DataFrame:
    """Listings joined to their stored details, with backfilled fields."""
    t = CorpusJobs(spark, root).tables
    return ingest.merge_listing_details(ingest.flatten_search_results(t.search_responses), t.detail_responses)


def _url_inputs(t) -> DataFrame:
    hrefs = ingest.raw_job_hrefs(t.stored_pages)
    listed = postings_io.scan_url_list(t.url_lines).select(F.lit("104").alias("source"), F.col("url").alias("raw_url"))
    return hrefs.unionByName(listed)


def url_canonicalization(spark: SparkSession, root: str) -> DataFrame:
    """Absolute, query-free URLs of the stored job links and the URL list."""
    inputs = _url_inputs(CorpusJobs(spark, root).tables)
    return inputs.select("source", "raw_url", ingest.canonical_url(F.col("raw_url"), F.col("source")).alias("url"))


def url_job_ids(spark: SparkSession, root: str) -> DataFrame:
    """Board job ids of the canonical job URLs."""
    inputs = _url_inputs(CorpusJobs(spark, root).tables)
    canon = inputs.select("source", ingest.canonical_url(F.col("raw_url"), F.col("source")).alias("url"))
    return canon.select("source", "url", ingest.url_job_id(F.col("url"), F.col("source")).alias("job_id"))


def job_link_harvest(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Job links of the stored search pages."""
    return ingest.harvest_job_links(CorpusJobs(spark, root).tables.stored_pages, limit)


def job_link_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First sighting of each Cake job link across keyword searches."""
    return ingest.dedup_links(ingest.harvest_job_links(CorpusJobs(spark, root).tables.stored_pages))


def page_text_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Visible text lines and first heading of every stored job page."""
    return ingest.extract_page_text(CorpusJobs(spark, root).tables.stored_pages).select("url", "source", "lines", "h1", "title")


def page_company_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Employer name of every stored job page."""
    pages = CorpusJobs(spark, root).tables.stored_pages
    job_pages = pages.filter(F.col("keyword_ord").isNull() & ~ingest.page_blocked(F.col("html")))
    return job_pages.select("url", "source", ingest.extract_company(F.col("html"), F.col("source")).alias("company"))


def page_labelled_values(spark: SparkSession, root: str) -> DataFrame:
    """Salary, location and experience values that follow their labels."""
    return ingest.extract_labelled_values(CorpusJobs(spark, root).tables.stored_pages)


def salary_line_detection(spark: SparkSession, root: str) -> DataFrame:
    """First pay-looking line of every stored job page's text."""
    text = ingest.extract_page_text(CorpusJobs(spark, root).tables.stored_pages)
    return text.select("url", "source", ingest.salary_line(F.col("lines"), F.col("source")).alias("salary_line"))


def location_line_detection(spark: SparkSession, root: str) -> DataFrame:
    """First place-naming line of every stored job page's text."""
    text = ingest.extract_page_text(CorpusJobs(spark, root).tables.stored_pages)
    return text.select("url", "source", ingest.location_line(F.col("lines"), F.col("source")).alias("location_line"))


def page_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings from stored job pages, backfilled from their listings."""
    t = CorpusJobs(spark, root).tables
    listings = ingest.first_listing_per_job(ingest.flatten_search_results(t.search_responses, None))
    return ingest.pages_to_postings(t.stored_pages, listings)


# -- whole runs and report bundles ----------------------------------------------------
def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def published_marts_reload(spark: SparkSession, root: str, out_root: str | None = None, database: str = batch.DATABASE) -> DataFrame:
    """Publish flat postings and the three marts as catalog tables, reload them and compare their totals by role."""
    c = CorpusJobs(spark, root)
    return batch.reconcile(batch.publish(c.flat, c.facts, c.roles, out_root or _run_dir(spark, "published"), database))


def batch_marts_run(
    spark: SparkSession, root: str, out_root: str | None = None, mode: str = "quarantine", database: str = batch.DATABASE
) -> DataFrame:
    """Whole batch run over the stored posting batch; returns the flat postings it wrote."""
    t = CorpusJobs(spark, root).tables
    raw = postings_io.scan_postings(spark, table_path(root, "raw_postings"), "parquet")
    out = batch.run_batch(
        raw, t.skill_taxonomy, t.skill_facets, t.role_prototypes, out_root or _run_dir(spark, "batch_run"), mode, database
    )
    return out.flat


def board_payload_collection(spark: SparkSession, root: str, out_root: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Stored 104 search and detail replies to raw postings appended to an event log, stamped with ``clock`` (default: now)."""
    t = CorpusJobs(spark, root).tables
    out = out_root or _run_dir(spark, "board_collection")
    return collection.board_payload_collection(
        t.search_responses, t.detail_responses, log_path=f"{out}/events", snapshot_path=f"{out}/snapshot", clock=clock
    )


def page_collection(spark: SparkSession, root: str, out_root: str | None = None, clock: datetime | None = None) -> DataFrame:
    """Stored browser pages to raw postings appended to an event log, stamped with ``clock`` (default: now)."""
    t = CorpusJobs(spark, root).tables
    out = out_root or _run_dir(spark, "page_collection")
    return collection.page_collection(
        t.stored_pages,
        t.search_responses,
        t.url_lines,
        log_path=f"{out}/events",
        snapshot_path=f"{out}/snapshot",
        clock=clock,
        queue_path=f"{out}/fetch_queue",
    )


def role_brief_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The role brief for every analysis role; its tables are written under ``out_root``."""
    c = CorpusJobs(spark, root)
    bundle = reports.role_brief(c.flat, c.facts, c.valid, c.roles)
    bundle.write_to(out_root or _run_dir(spark, "role_brief"))
    return bundle.main


def figure_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Figure data (curriculum gap and companions), written under ``out_root``."""
    c = CorpusJobs(spark, root)
    bundle = reports.figure_tables(c.flat, c.facts, c.roles, c.tables.syllabi)
    bundle.write_to(out_root or _run_dir(spark, "figure_tables"))
    return bundle.main


# -- role models --------------------------------------------------------------------------
def prototype_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of each posting's skills to each role prototype."""
    c = CorpusJobs(spark, root)
    return role_models.prototype_similarity(c.enricher.tag_skills(c.valid), c.enricher.roles)


def prototype_role_clustering(spark: SparkSession, root: str, max_rounds: int = 20) -> DataFrame:
    """Iterative nearest-prototype clustering of the postings."""
    c = CorpusJobs(spark, root)
    vectors = staged(
        c.enricher.tag_skills(c.valid).select("posting_id", F.transform("skills", lambda s: s["skill_id"]).alias("ids")),
        "posting_vectors",
    )
    out, _ = role_models.prototype_role_clustering(vectors, c.enricher.roles, max_rounds)
    return out


def learned_role_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Role classifier learned from reviewer labels, applied to every posting."""
    c = CorpusJobs(spark, root)
    tagged = c.enricher.tag_skills(c.valid)
    features = staged(
        role_models.with_title_text(role_models.classifier_features(tagged, c.enricher.roles)).select(
            "posting_id", "rule_features", "skill_text", "title_text"
        ),
        "classifier_features",
    )
    labelled = role_models.labelled_examples(features, c.tables.role_labels)
    if labelled.select("role").distinct().limit(2).count() < 2:
        raise ValueError("role_labels must name at least two roles of valid postings to learn from")
    model = role_models.train_role_classifier(labelled)
    return role_models.predict_roles(model, features)
