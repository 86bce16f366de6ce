"""A corpus folder with its compiled dimensions and the shared derived tables.

``CorpusJobs`` is what every report builder starts from: it reads the stored
tables of one folder, compiles the skill and role dimensions once, and exposes
the standard derivations (valid postings, normalized postings, flat rows,
posting-skill facts) as lazy DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.operators.dimensions import role_dim, skill_dim
from talentgrid.operators.enrich import Enricher, explode_posting_skills, flatten_with_count
from talentgrid.operators.validation import valid_postings
from talentgrid.sources.stage import write_stage
from talentgrid.sources.postings_io import content_version, path_exists
from talentgrid.sources.tables import Corpus, spread, table_path

DIMENSION_TABLES = ("skill_taxonomy", "skill_facets", "role_prototypes")

# Compiled enrichers and written normalized postings by (application, table
# paths, table fingerprints).
_ENRICHERS: dict[tuple, Enricher] = {}
_NORMALIZED: dict[tuple, str] = {}


class CorpusJobs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Corpus(spark, root)

    @cached_property
    def skills(self) -> DataFrame:
        return skill_dim(self.tables.skill_taxonomy, self.tables.skill_facets)

    @cached_property
    def roles(self) -> DataFrame:
        return role_dim(self.tables.role_prototypes)

    @cached_property
    def enricher(self) -> Enricher:
        """The compiled tagger and role scorer, shared by every report of this session.

        Compiling reads the three dimension tables; the result is reused while
        their files are unchanged, so a rewritten taxonomy is picked up.
        """
        key = self._version_key(DIMENSION_TABLES)
        cached = _ENRICHERS.get(key)
        if cached is None:
            cached = Enricher.from_tables(self.tables.skill_taxonomy, self.tables.skill_facets, self.tables.role_prototypes)
            _ENRICHERS[key] = cached
        return cached

    @cached_property
    def valid(self) -> DataFrame:
        return valid_postings(spread(self.tables.raw_postings))

    def _version_key(self, tables: tuple[str, ...]) -> tuple:
        paths = [table_path(self.root, n) for n in tables]
        return (
            self.spark.sparkContext.applicationId,
            tuple(paths),
            tuple(content_version(self.spark, p) for p in paths),
        )

    @cached_property
    def normalized(self) -> DataFrame:
        """Normalized postings, written once to the work folder and read back.

        The written table is shared by every report of the session while the
        posting batch and the dimension tables are unchanged, so tagging runs
        once per corpus version rather than once per report.
        """
        key = self._version_key(("raw_postings",) + DIMENSION_TABLES)
        path = _NORMALIZED.get(key)
        if path is None or not path_exists(self.spark, f"{path}/_SUCCESS"):
            path = write_stage(self.enricher.normalize(self.valid), "normalized_postings")
            _NORMALIZED[key] = path
        return self.spark.read.parquet(path)

    def normalized_lazy(self) -> DataFrame:
        """Normalized postings as one lazy projection (for single-pass reports)."""
        return self.enricher.normalize(self.valid)

    @cached_property
    def flat(self) -> DataFrame:
        """Flat postings plus ``skill_count``."""
        return flatten_with_count(self.normalized)

    @cached_property
    def flat_lazy(self) -> DataFrame:
        """Flat postings as one lazy projection, for reports that read them once."""
        return flatten_with_count(self.normalized_lazy())

    @cached_property
    def facts(self) -> DataFrame:
        return explode_posting_skills(self.normalized)

    def event_postings(self, keep_time: bool = True) -> DataFrame:
        """Valid postings of the event log, carrying ``event_time``."""
        ev = spread(self.tables.posting_events).select("event_time", "posting.*")
        return valid_postings(ev, keep=("event_time",) if keep_time else ())


def analysis_roles(roles: DataFrame) -> DataFrame:
    """Roles shown in reports: every role except the unscored one."""
    return roles.filter(F.col("role") != "other")
