"""Role models beyond the rule scorer: prototype similarity, clustering, learning.

Postings are sparse binary vectors over the skill taxonomy; role prototypes
are weighted vectors (2 for a core skill, 1 for a supporting one, 3 for
both).  Prototype and centre vectors are bounded by the taxonomy size, so
every posting is compared with all of them in one row-local pass.  Iterative clustering keeps the posting vectors in one
staged table and makes one aggregation pass per round; the classifier uses
Spark ML, whose training aggregates gradients across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.matching import RoleScorer

MAX_ROUNDS = 20
MAX_CENTRE_ENTRIES = 100_000


def prototype_vectors(scorer: RoleScorer) -> dict[str, dict[str, float]]:
    """Weighted skill vector of every scored role."""
    out = {}
    for spec in scorer.scored:
        vec: dict[str, float] = {}
        for s in spec.core:
            vec[s] = vec.get(s, 0.0) + 2.0
        for s in spec.supporting:
            vec[s] = vec.get(s, 0.0) + 1.0
        out[spec.role] = vec
    return out


def _map_literal(vec: dict[str, float]) -> Column:
    if not vec:
        return F.create_map().cast("map<string,double>")
    keys = F.array(*[F.lit(k) for k in vec])
    vals = F.array(*[F.lit(float(v)) for v in vec.values()])
    return F.map_from_arrays(keys, vals)


def cosine(ids: Column, vec: dict[str, float]) -> Column:
    """Cosine of a binary vector (the ids) with a weighted vector; null if either is zero.

    The norm is summed with ``math.fsum``, which rounds the same whatever the
    order of the entries, so centres rebuilt from collected rows (in no fixed
    order) give bit-identical similarities and ties always fall to priority.
    """
    norm = math.sqrt(math.fsum(v * v for v in vec.values()))
    if norm == 0:
        return F.lit(None).cast("double")
    m = _map_literal(vec)
    dot = F.aggregate(ids, F.lit(0.0), lambda acc, s: acc + F.coalesce(F.element_at(m, s), F.lit(0.0)))
    n = F.size(ids)
    return F.when(n > 0, dot / (F.sqrt(n.cast("double")) * F.lit(norm)))


def prototype_similarity(tagged: DataFrame, scorer: RoleScorer) -> DataFrame:
    """Cosine similarity of every posting row's skill set to every role prototype."""
    ids = F.transform("skills", lambda s: s["skill_id"])
    vecs = prototype_vectors(scorer)
    sims = F.array(
        *[F.struct(F.lit(r).alias("role"), cosine(ids, v).alias("similarity")) for r, v in vecs.items()]
    )
    # A plain inline would filter by the size of its array first, and run the tagger for every role to know it.
    return tagged.select("posting_id", F.inline_outer(sims))


class Centres:
    """Weighted skill vectors, one for each role, to which batches of postings are assigned inside a task."""

    def __init__(self, vectors: dict[str, dict[str, float]], priority: dict[str, int]):
        self.roles = sorted(sorted(vectors, reverse=True), key=priority.get)  # of equally similar roles the first is taken
        self.vectors = [vectors[r] for r in self.roles]
        self.norms = [math.sqrt(math.fsum(v * v for v in vec.values())) for vec in self.vectors]

    def nearest(self, ids: Skills) -> tuple[np.ndarray, np.ndarray]:
        """Place of the most similar role, and the cosine, for every posting; -1 if only zero vectors are left."""
        best, place = np.full(len(ids.sizes), -np.inf), np.zeros(len(ids.sizes), np.int64)
        for i, (vec, norm) in enumerate(zip(self.vectors, self.norms, strict=True)):
            if norm == 0:
                similarity = np.full(len(best), -1.0)
            else:
                weights = np.array([vec.get(s, 0.0) for s in ids.names])
                dot = np.bincount(ids.row, weights[ids.skill], len(best))
                similarity = dot / (np.sqrt(np.maximum(ids.sizes, 1).astype(float)) * norm)
            better = similarity > best
            best[better], place[better] = similarity[better], i
        return place, best


class Skills:
    """The skill ids of a batch of postings, each id by its place among the ``names`` of the batch."""

    def __init__(self, ids: pa.ListArray):
        coded = ids.flatten().dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        self.skill = coded.indices.to_numpy().astype(np.int64)
        self.sizes = pc.list_value_length(ids).to_numpy()
        self.row = np.repeat(np.arange(len(ids)), self.sizes)


def _round(with_skills: DataFrame, centres: Centres, previous: Centres | None) -> DataFrame:
    """``role`` and ``skill`` with the postings ``n`` assigned to the role that have the skill.

    Rows without a skill count all postings of the role, and how many have ``changed`` their role.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Skills(batch["ids"])
            place, _ = centres.nearest(ids)
            changed = np.ones(len(place), bool)
            if previous is not None:
                changed = np.array(centres.roles)[place] != np.array(previous.roles)[previous.nearest(ids)[0]]
            n_roles, n_skills = len(centres.roles), len(ids.names)
            n = np.bincount(place[ids.row] * n_skills + ids.skill, minlength=n_roles * n_skills)
            at = np.flatnonzero(n)
            roles = np.r_[at // n_skills, np.arange(n_roles)]
            yield pa.RecordBatch.from_pydict(
                {
                    "role": pa.array([centres.roles[r] for r in roles], pa.string()),
                    "skill": pa.array([ids.names[s] for s in at % n_skills] + [None] * n_roles, pa.string()),
                    "n": np.r_[n[at], np.bincount(place, minlength=n_roles)],
                    "changed": np.r_[np.zeros(len(at), np.int64), np.bincount(place[changed], minlength=n_roles)],
                }
            )

    counts = with_skills.select("ids").mapInArrow(each, "role string, skill string, n long, changed long")
    return counts.groupBy("role", "skill").agg(F.sum("n").alias("n"), F.sum("changed").alias("changed")).filter("n > 0")


def _assigned(vectors: DataFrame, centres: Centres) -> DataFrame:
    """``posting_id``, ``cluster_role`` and ``similarity``, both null for postings without skills."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Skills(batch["ids"])
            place, similarity = centres.nearest(ids)
            none = ids.sizes == 0
            role = pa.array(centres.roles, pa.string()).take(pa.array(place, mask=none))
            yield pa.RecordBatch.from_pydict({"posting_id": batch["posting_id"], "cluster_role": role, "similarity": pa.array(similarity, mask=none)})

    return vectors.select("posting_id", "ids").mapInArrow(each, "posting_id string, cluster_role string, similarity double")


def prototype_role_clustering(
    vectors: DataFrame, scorer: RoleScorer, max_rounds: int = MAX_ROUNDS
) -> tuple[DataFrame, int]:
    """Nearest-prototype clustering of posting skill vectors, started at the prototypes.

    ``vectors`` holds ``posting_id`` and ``ids`` (tagged skill ids), ideally a
    staged table.  Round ``t`` assigns every posting to its most similar
    centre and moves each centre to the mean of its postings (an empty centre
    stays); it stops when an assignment repeats the previous one, or after
    ``max_rounds``.  Every round is one pass that sends on only counts.
    Returns the final assignment and the rounds used.
    """
    priority = {s.role: s.priority for s in scorer.scored}
    centres = prototype_vectors(scorer)  # the centres the current round assigns to
    previous: dict[str, dict[str, float]] | None = None  # the centres of the round before
    with_skills = vectors.filter(F.size("ids") > 0)
    rounds = 0
    for t in range(1, max_rounds + 1):
        rounds = t
        if t == max_rounds:
            break
        # Per-centre skill frequencies: at most centres x taxonomy rows, and one row per centre.
        step = _round(with_skills, Centres(centres, priority), Centres(previous, priority) if previous else None)
        rows = step.limit(MAX_CENTRE_ENTRIES + len(centres) + 1).collect()
        n_by = {r["role"]: r["n"] for r in rows if r["skill"] is None}
        if previous is not None and sum(r["changed"] for r in rows) == 0:
            break
        if len(rows) - len(n_by) > MAX_CENTRE_ENTRIES:
            raise ValueError("centre vectors exceed the size bound")
        moved = {role: dict(vec) for role, vec in centres.items()}
        for role in n_by:
            moved[role] = {}
        for r in rows:
            if r["skill"] is not None:
                moved[r["role"]][r["skill"]] = r["n"] / n_by[r["role"]]
        previous, centres = centres, moved
    return _assigned(vectors, Centres(centres, priority)).withColumn("rounds", F.lit(rounds)), rounds


def classifier_features(tagged: DataFrame, scorer: RoleScorer) -> DataFrame:
    """Features from tagged skills and title only: rule scores, the rule's choice, skills, title words."""
    ids = F.transform("skills", lambda s: s["skill_id"])
    lower_title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    scored = tagged.withColumn("_scores", scorer.scores(ids, lower_title))
    best = scorer.best(F.col("_scores"))
    role, _ = scorer.classify(best)
    roles = [s.role for s in scorer.specs]
    score_vals = F.transform("_scores", lambda s: s["score"])
    onehot = F.array(*[F.when(role == F.lit(r), F.lit(1.0)).otherwise(F.lit(0.0)) for r in roles])
    return scored.select(
        "*",
        array_to_vector(F.concat(score_vals, onehot)).alias("rule_features"),
        F.array_join(ids, " ").alias("skill_text"),
    )


def labelled_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with their reviewer role; a label holds for every row of its posting id."""
    return features.join(labels.select("posting_id", "role"), "posting_id", "inner")


def train_role_classifier(labelled: DataFrame):
    """Fit a multinomial logistic regression on labelled feature rows (``role`` is the label).

    Returns ``(labels, model)``: the label order and the fitted feature and
    classifier pipeline, which needs no label column to predict.
    """
    indexer = StringIndexer(inputCol="role", outputCol="label", handleInvalid="skip").fit(labelled)
    skills_tok = RegexTokenizer(inputCol="skill_text", outputCol="skill_tokens", pattern="\\s+", toLowercase=False)
    skills_tf = HashingTF(inputCol="skill_tokens", outputCol="skill_tf", numFeatures=1 << 10, binary=True)
    title_tok = RegexTokenizer(inputCol="title_text", outputCol="title_tokens", pattern="[^\\p{L}\\p{N}]+")
    title_tf = HashingTF(inputCol="title_tokens", outputCol="title_tf", numFeatures=1 << 10, binary=True)
    assemble = VectorAssembler(inputCols=["rule_features", "skill_tf", "title_tf"], outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    pipeline = Pipeline(stages=[skills_tok, skills_tf, title_tok, title_tf, assemble, lr])
    return list(indexer.labels), pipeline.fit(indexer.transform(labelled))


def predict_roles(trained, features: DataFrame) -> DataFrame:
    """Predicted role and its probability for every feature row."""
    labels, model = trained
    to_role = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=labels)
    scored = to_role.transform(model.transform(features))
    return scored.select(
        "posting_id", "predicted_role", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def with_title_text(df: DataFrame) -> DataFrame:
    return df.withColumn("title_text", F.lower(F.coalesce(F.col("title"), F.lit(""))))
