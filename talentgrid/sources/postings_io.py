"""Reading and writing postings, the event log, fact tables and marts.

Every reader passes an explicit schema.  JSON lines and Parquet split across
tasks; a single JSON array (``multiLine``) cannot, so it suits small batches
only.  Writers overwrite whole outputs so a re-run yields the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.functions.text import WHITESPACE_CLASS, strip_ws
from talentgrid.schemas import POSTING_EVENT, PUBLISHED, RAW_FIELDS, RAW_POSTING

EVENT_TYPE = "posting_seen"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def content_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(files, total bytes, latest modification time) of a file or folder tree.

    A cheap fingerprint of a small table: it changes whenever a file is
    rewritten, added or removed.  Missing paths give ``(0, 0, 0)``.
    """
    fs, hpath = _fs_status(spark, path)
    if not fs.exists(hpath):
        return (0, 0, 0)
    files = fs.listFiles(hpath, True)
    n = size = latest = 0
    while files.hasNext():
        st = files.next()
        n += 1
        size += st.getLen()
        latest = max(latest, st.getModificationTime())
    return (n, size, latest)


def scan_postings(spark: SparkSession, path: str, fmt: str = "jsonl") -> DataFrame:
    """Read a posting batch with the all-string raw schema.

    ``fmt`` is ``json`` (one JSON array), ``jsonl`` (one object per line) or
    ``parquet``.  Values that are not strings in the file (a numeric id) are
    read as their text.
    """
    if fmt == "json":
        df = spark.read.schema(RAW_POSTING).option("multiLine", True).json(path)
    elif fmt == "jsonl":
        df = spark.read.schema(RAW_POSTING).json(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
        missing = [c for c in RAW_FIELDS if c not in df.columns]
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
        df = df.select(*[F.col(c).cast("string").alias(c) for c in RAW_FIELDS])
    else:
        raise ValueError(f"unknown posting format {fmt!r}")
    return df.select(*RAW_FIELDS)


def events_from_postings(raw: DataFrame, clock: Column | None = None) -> DataFrame:
    """Wrap postings as ``posting_seen`` events stamped with ``clock`` (default: now)."""
    stamp = clock if clock is not None else F.current_timestamp()
    return raw.select(
        F.lit(EVENT_TYPE).alias("event_type"),
        stamp.cast("timestamp").alias("event_time"),
        F.struct(*[F.col(c).cast("string").alias(c) for c in RAW_FIELDS]).alias("posting"),
    )


def append_events(raw: DataFrame, path: str, clock: Column | None = None) -> None:
    """Append one event per posting to the JSON-lines event log at ``path``.

    Earlier events are never rewritten; each call adds new part files.
    """
    writer = events_from_postings(raw, clock).write.mode("append").option("ignoreNullFields", False)
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def replay_events(spark: SparkSession, path: str, fmt: str = "jsonl") -> DataFrame:
    """Unwrap every event of the log into raw postings plus ``event_time``.

    A missing log yields an empty, typed DataFrame.  Blank lines are skipped by
    the JSON reader; there is no dedup and no filter on ``event_type``.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], POSTING_EVENT).select("event_time", "posting.*")
    if fmt == "parquet":
        events = spark.read.parquet(path)
    else:
        events = spark.read.schema(POSTING_EVENT).json(path)
    return events.select("event_time", *[F.col(f"posting.{c}").cast("string").alias(c) for c in RAW_FIELDS])


def export_raw(raw: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines snapshot of the batch, keeping null fields."""
    raw.select(*RAW_FIELDS).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def scan_url_list(lines: DataFrame, line_col: str = "line", order_col: str | None = "line_ord") -> DataFrame:
    """URLs from a list file: stripped lines, blanks and ``#`` comments dropped."""
    stripped = strip_ws(F.col(line_col))
    out = lines.select(*([order_col] if order_col else []), stripped.alias("url")).filter(
        (F.col("url") != "") & ~F.col("url").startswith("#")
    )
    if order_col:
        out = out.orderBy(order_col).drop(order_col)
    return out


# Reference SQL (DuckDB) for ``scan_url_list`` over the stored ``url_lines``
# table; the white space class of ``strip_ws`` is valid RE2 as written.
URL_LIST_SQL = f"""
WITH stripped AS (
  SELECT row_number() OVER () AS line_ord,
         regexp_replace(line, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS url
  FROM url_lines
)
SELECT url FROM stripped
WHERE url <> '' AND NOT starts_with(url, '#')
ORDER BY line_ord
"""


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a URL list text file (one URL per line)."""
    lines = spark.read.text(path).withColumn("line_ord", F.monotonically_increasing_id())
    return scan_url_list(lines, "value")


def write_table(df: DataFrame, root: str, name: str, csv: bool = True) -> None:
    """Overwrite ``<root>/<name>`` as Parquet and, optionally, ``<root>/<name>_csv`` as CSV."""
    df.write.mode("overwrite").parquet(f"{root}/{name}")
    if csv:
        flat = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map") else F.col(f.name)
                for f in df.schema.fields
            ]
        )
        flat.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{root}/{name}_csv")


def write_lake(flat: DataFrame, posting_skills: DataFrame, root: str) -> None:
    """Overwrite both fact tables as Parquet and CSV with a header."""
    write_table(flat, root, "normalized_postings")
    write_table(posting_skills, root, "posting_skills")


def publish_tables(tables: dict[str, DataFrame], root: str, database: str) -> None:
    """Overwrite the tables as Parquet and CSV below ``root`` and register them in the catalog's ``database``.

    Earlier tables of the same names are replaced.
    """
    for name, df in tables.items():
        write_table(df, root, name)
        spark = df.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"`{database}`.`{name}`", path=f"{root}/{name}", source="parquet")


def published_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The flat postings and the three marts from the catalog, with their declared types; fails if one is missing."""
    out = {}
    for name, schema in PUBLISHED.items():
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            raise ValueError(f"table {database}.{name} is not published")
        out[name] = spark.table(f"`{database}`.`{name}`").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return out


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream.

    A directory streams its files as they arrive, one split per file block.
    A single-file table streams through its folder with a file-name filter;
    it arrives as one split, so it is spread round-robin over the default
    parallelism, or the CPU-bound text work downstream would run on one core.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    stream = reader.option("pathGlobFilter", name).parquet(parent)
    return stream.repartition(spark.sparkContext.defaultParallelism)
