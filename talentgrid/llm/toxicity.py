"""A linear classifier of toxic texts over character n-grams.

A text's features are the different n-grams it contains.  Each is scaled by its
naive Bayes log-count ratio, how much more usual it is in toxic texts, and a
logistic regression learns weights for the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.words import groups

#: N-gram lengths in bytes, and the bits of the table they are hashed into.
LENGTHS, BITS = (4, 5), 18
#: The classifier is fitted on at most about so many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 8_000
#: Labelled texts whose id falls into this one of five parts are held out from learning.
PARTS, HELD_OUT_PART = 5, 0
PASSES, BATCH, RATE, SMOOTHING, DECAY = 20, 128, 3.0, 1.0, 1e-6
#: The part of the training texts that sets the threshold instead of the weights.
THRESHOLD_PART = 0.2


def ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text: the table places of its different n-grams, in lower case and with white space as one space."""
    clean = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\t-\r ]+", " ")
    clean = pc.binary_join_element_wise(pa.scalar(" "), clean, pa.scalar(" "), pa.scalar(""))
    data = np.frombuffer(b"".join(clean.cast(pa.binary()).to_pylist()) + bytes(max(LENGTHS)), np.uint8).astype(np.uint64)
    places, size = [], len(data) - max(LENGTHS)
    for length in LENGTHS:
        value = np.full(size, length, np.uint64)
        for k in range(length):
            value = value * np.uint64(0x100000001B3) + data[k : k + size]
        value ^= value >> np.uint64(29)
        places.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))
    last = np.zeros(1 << BITS, np.int32)
    start = 0
    for size in pc.binary_length(clean).to_pylist():
        own = np.concatenate([p[start : max(start, start + size - n + 1)] for p, n in zip(places, LENGTHS, strict=True)])
        order = np.arange(len(own), dtype=np.int32)
        last[own] = order
        yield own[last[own] == order]
        start += size


def fit(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by table place, with the log-count ratios multiplied in, and the intercept."""
    counts = [np.full(1 << BITS, SMOOTHING), np.full(1 << BITS, SMOOTHING)]
    for own, label in zip(features, toxic, strict=True):
        counts[int(label)][own] += 1
    ratio = np.log(counts[1] / (toxic.sum() + 2 * SMOOTHING)) - np.log(counts[0] / (len(toxic) - toxic.sum() + 2 * SMOOTHING))
    weights, squares = np.zeros(1 << BITS), np.full(1 << BITS, 1e-8)
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    bias, bias_squares = float(np.log(rate / (1 - rate))), 1e-8
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for batch in np.array_split(rng.permutation(len(features)), max(1, len(features) // BATCH)):
            if not len(batch):
                continue
            own = np.concatenate([features[i] for i in batch])
            sizes = np.array([len(features[i]) for i in batch])
            row = np.repeat(np.arange(len(batch)), sizes)
            values = ratio[own] / np.sqrt(np.maximum(sizes, 1))[row]
            score = np.bincount(row, weights[own] * values, len(batch)) + bias
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic[batch]
            slope = np.bincount(own, error[row] * values, 1 << BITS) / len(batch) + DECAY * weights
            squares += slope**2
            weights -= RATE * slope / np.sqrt(squares)
            bias_squares += error.mean() ** 2
            bias -= RATE * error.mean() / np.sqrt(bias_squares)
    return (weights * ratio).astype(np.float32), bias


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    sums = [weights[own].sum() / np.sqrt(max(1, len(own))) for part in groups(texts) for own in ngrams(part)]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -30, 30)))


def dividing_score(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value that divides the two classes with the fewest errors: the middle of the gap there."""
    order = np.argsort(values)
    values, toxic = values[order], toxic[order]
    best = int(np.argmax(np.cumsum(1 - 2 * toxic)))
    return float(values[best : best + 2].mean())


def _fitted(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    features = [own for part in groups(texts) for own in ngrams(part)]
    aside = int(len(features) * THRESHOLD_PART)
    if 0 < toxic[:aside].sum() < aside:
        weights, _ = fit(features[aside:], toxic[aside:])
        sums = np.array([weights[own].sum() / np.sqrt(max(1, len(own))) for own in features[:aside]])
        return weights, -dividing_score(sums, toxic[:aside])
    return fit(features, toxic)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float] | None:
    """Fit the classifier in one task on a bounded number of labelled texts; None if no text is labelled.

    A ``doc_id`` labelled more than once counts as toxic if any label says so.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter(~held_out())
    share = min(1.0, TRAINING_TEXTS / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("toxic", pa.float64())]))
        if len(table):
            weights, bias = _fitted(pa.concat_arrays(table["text"].chunks), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [float(bias)]})

    # The bound on the labels makes this side small.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("text", F.col("toxic").cast("double").alias("toxic"), F.xxhash64("doc_id").alias("h"))
    found = rows.repartition(1).sortWithinPartitions("h", "text").select("text", "toxic").mapInArrow(learn, "weights binary, bias double").collect()
    return (np.frombuffer(found[0]["weights"], np.float32), found[0]["bias"]) if found else None


def held_out():
    """Whether a document is kept from learning, told by its id alone."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % PARTS == HELD_OUT_PART
    return F.coalesce(part, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  A null text is scored as an
    empty one.  Without any labelled text all scores are 0.  Repeated rows get equal
    scores; other columns are ignored, and an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, *model.value) if model.value else np.zeros(len(texts)), pa.float64())

    rows = docs.select("doc_id", held_out().alias("held_out"), scored("text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
