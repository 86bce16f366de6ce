"""Collection runs: stored board payloads to raw postings on the event log.

Both runs end the same way: the postings of the run are appended to the
event log as ``posting_seen`` events stamped with the run's clock (earlier
events are never rewritten) and a JSON snapshot of the batch is overwritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.operators import ingest
from talentgrid.sources import postings_io


def _clock(clock: datetime | None):
    return F.lit(clock or datetime.now(timezone.utc)).cast("timestamp")


def _publish(raw: DataFrame, log_path: str | None, snapshot_path: str | None, stamp) -> None:
    if log_path:
        postings_io.append_events(raw, log_path, stamp)
    if snapshot_path:
        postings_io.export_raw(raw, snapshot_path)


def board_payload_collection(
    search: DataFrame,
    detail: DataFrame,
    log_path: str | None = None,
    snapshot_path: str | None = None,
    clock: datetime | None = None,
    limit: int = ingest.LISTING_LIMIT,
) -> DataFrame:
    """Stored 104 search and detail replies to raw postings, one per listing item.

    Bot-check and error replies are dropped first; the same job found under
    two keywords gives two rows.
    """
    stamp = _clock(clock)
    search_ok = search.filter(~ingest.response_blocked(F.col("status"), F.col("body")))
    detail_ok = detail.filter(~ingest.response_blocked(F.col("status"), F.col("body")))
    merged = ingest.merge_listing_details(ingest.flatten_search_results(search_ok, limit), detail_ok)
    raw = merged.select(
        *ingest.LISTING_COLUMNS,
        F.lit(None).cast("string").alias("posted_date"),
        F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetched_at"),
    )
    _publish(raw, log_path, snapshot_path, stamp)
    return merged.select(*ingest.LISTING_COLUMNS, stamp.alias("fetched_at"))


def page_collection(
    pages: DataFrame,
    search: DataFrame | None = None,
    url_lines: DataFrame | None = None,
    log_path: str | None = None,
    snapshot_path: str | None = None,
    clock: datetime | None = None,
    queue_path: str | None = None,
) -> DataFrame:
    """Stored browser pages to raw postings.

    Every stored job page is read, joined to its listing and turned into a
    posting.  Job links harvested from the search pages (Cake links
    deduplicated across keywords) and the URL list that have no stored page
    yet are written to ``queue_path`` as the next fetch list.
    """
    stamp = _clock(clock)
    harvested = ingest.harvest_job_links(pages, None)
    links_104 = harvested.filter(F.col("source") == "104").select("source", "url")
    links_cake = ingest.dedup_links(harvested).select(F.lit("cake").alias("source"), "url")
    queue = links_104.unionByName(links_cake)
    if url_lines is not None:
        listed = postings_io.scan_url_list(url_lines).select(
            F.lit("104").alias("source"), ingest.canonical_url(F.col("url"), F.lit("104")).alias("url")
        )
        queue = queue.unionByName(listed)
    if queue_path:
        # Links still to be fetched: harvested or listed, and not stored as a page yet.
        stored = pages.select(F.col("source").alias("_s"), ingest.canonical_url(F.col("url"), F.col("source")).alias("_u"))
        queue.distinct().join(
            stored, (F.col("source") == F.col("_s")) & (F.col("url") == F.col("_u")), "left_anti"
        ).write.mode("overwrite").parquet(queue_path)
    job_pages = pages.filter(F.col("keyword_ord").isNull())
    listings = None
    if search is not None:
        listings = ingest.first_listing_per_job(ingest.flatten_search_results(search, None))
    raw = ingest.pages_to_postings(job_pages, listings)
    _publish(raw, log_path, snapshot_path, stamp)
    return raw
