"""Replacing personal data by keyed surrogates.

Every entity gets one made-up value of its kind for the whole corpus, so mentions
that refer to the same person or address still do, and different ones stay
different: proposed surrogates are compared across the corpus, and an entity whose
surrogate is taken, or is itself somebody's real value, gets another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.entities import find_entities, replace_entities, surrogate
from talentgrid.sources.stage import staged

ENTITY = pa.struct([("kind", pa.string()), ("value", pa.string())])


def _entities_in(text: Column) -> Column:
    """The different entities of a text."""

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def found(texts: pa.Array) -> pa.Array:
        each = ({(f.kind, f.value) for f in find_entities(t.as_py() or "")} for t in texts)
        return pa.array([[{"kind": k, "value": v} for k, v in sorted(e)] for e in each], pa.list_(ENTITY))

    return found(text)


def _propose(entities: DataFrame, key: str) -> DataFrame:
    @F.arrow_udf("string")
    def proposed(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True)
        return pa.array([surrogate(*row, key) for row in rows], pa.string())

    return entities.withColumn("surrogate", proposed("kind", "value", "attempt"))


def choose_surrogates(entities: DataFrame, key: str, propose=_propose) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for different ``entities`` (``kind``, ``value``), no surrogate twice in a kind."""
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("is_real"))
    chosen = entities.withColumn("attempt", F.lit(0))
    while True:
        chosen = staged(propose(chosen.select("kind", "value", "attempt"), key), "surrogates")
        # Who had a surrogate first keeps it.
        first = chosen.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        judged = chosen.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("first.value") != F.col("value")) | F.col("is_real").isNotNull()
        judged = judged.select("kind", "value", F.when(again, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"), again.alias("again"))
        if judged.filter("again").isEmpty():
            return chosen.select("kind", "value", "surrogate")
        chosen = judged


def surrogate_rows(docs: DataFrame, key: str) -> DataFrame:
    """``row``, each row of ``docs`` with personal data in ``text`` replaced, and ``n_entities``, how many different ones it had.

    Null, empty and clean texts stay as they are.  Repeated rows get equal texts.
    The same ``key`` gives the same surrogates over the same corpus.  An empty table
    gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), _entities_in(F.col("text")).alias("found"))
    private = staged(rows.filter(F.size("found") > 0).withColumn("at", F.monotonically_increasing_id()), "private_documents")
    mentions = private.select("at", F.inline("found"))
    chosen = choose_surrogates(staged(mentions.select("kind", "value").distinct(), "entities"), key)
    own = mentions.join(chosen, ["kind", "value"]).groupBy("at").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("chosen"))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        pairs: Iterator = zip(texts, chosen, strict=True)
        return pa.array([replace_entities(t.as_py(), {(c["kind"], c["value"]): c["surrogate"] for c in own.as_py()}) for t, own in pairs], pa.string())

    text = replaced(F.col("row.text"), F.col("chosen"))
    changed = private.join(own, "at").select(F.col("row").withField("text", text).alias("row"), F.size("found").alias("n_entities"))
    return rows.filter(F.size("found") == 0).select("row", F.lit(0).alias("n_entities")).unionByName(changed)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text`` and all other columns as they are."""
    return surrogate_rows(docs, key).select("row.*")
