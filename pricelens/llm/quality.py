"""Scores documents with a factorisation machine over hashed words, statistics of their structure, and metadata.

A factorisation machine adds to a linear model the interactions of all pairs of features, each the product of two
short vectors. The sum over pairs is half of the square of the sum less the sum of squares, so scoring takes time
in proportion to the features of a text and not to their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.shingles import slices, text_bytes
from pricelens.llm.storage import stored
from pricelens.llm.text_counts import first_occurrences, text_counts, word_hashes, word_spans

WORD_BITS = 13
LEVELS = 16
#: Ratios that describe the structure of a text, by name: counted part, counted whole. Each becomes one of LEVELS levels.
RATIOS = {
    "distinct": ("distinct_words", "words"), "capitals": ("capitals", "characters"), "symbols": ("symbols", "characters"),
    "digits": ("digits", "characters"), "marks": ("marks", "characters"), "lines": ("lines", "words"), "words": ("words", "characters"),
}


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine: the weight and the vector of each feature, the rate of label 1 where nothing was learned."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]


def _levels(share: np.ndarray) -> np.ndarray:
    """Levels of ratios, two for each doubling, so that small ratios are told apart too; 0 has a level of its own."""
    with np.errstate(divide="ignore"):
        return np.clip(np.where(share > 0, LEVELS - 1 + np.floor(2 * np.log2(share)), 0), 0, LEVELS - 1).astype(np.int64)


def feature_count(metadata: tuple[str, ...]) -> int:
    return (1 << WORD_BITS) + LEVELS * len(RATIOS) + 64 * (1 + len(metadata))


def text_features(data: np.ndarray, at: np.ndarray, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of texts, one after the other: their numbers, their values, and where each text's start.

    Words count once each, hashed, with values whose squares add up to 1 for a text. Then come the levels of its ratios,
    its length and each column of metadata (numbers of 0 or more, by doublings).
    """
    data, at = data[at[0] : at[-1]], at - at[0]
    texts = len(at) - 1
    counts = text_counts(data, at)
    starts, ends, first = word_spans(data, at)
    owner = np.repeat(np.arange(texts), np.diff(first))
    hashes = word_hashes(data, starts, ends) if len(starts) else np.empty(0, np.uint64)
    words = np.unique(owner << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    owner, words = words >> WORD_BITS, words & ((1 << WORD_BITS) - 1)
    held = np.bincount(owner, minlength=texts)
    values = 1 / np.sqrt(held[owner])

    base, extra = 1 << WORD_BITS, []
    for part, whole in RATIOS.values():
        extra.append(base + _levels(counts[part] / np.maximum(counts[whole], 1)))
        base += LEVELS
    for size in [counts["characters"], *metadata]:
        extra.append(base + np.clip(np.log2(np.maximum(size, 0) + 1), 0, 63).astype(np.int64))
        base += 64
    number = np.concatenate([words, *extra])
    owner = np.concatenate([owner, np.tile(np.arange(texts), len(extra))])
    order = np.lexsort((number, owner))
    value = np.concatenate([values, np.ones(texts * len(extra))])[order]
    return number[order], value, np.concatenate(([0], np.cumsum(held + len(extra))))


def probabilities(model: QualityModel, numbers: np.ndarray, values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability of label 1 for texts given by their features; each text has some."""
    vectors = model.factors[numbers] * values[:, None]
    total, squares = (np.add.reduceat(x, at[:-1], axis=0) for x in (vectors, vectors * vectors))
    pairs = (total * total - squares).sum(axis=1) / 2
    margin = model.intercept + np.add.reduceat(model.weights[numbers] * values, at[:-1]) + pairs
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def _over_texts(each: Callable[..., list[pa.Array]], metadata: tuple[str, ...], names: list[str]) -> Callable:
    """A function over Arrow batches of metadata columns, a text and others that it passes on before ``names``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(len(metadata)))
            numbers = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(metadata))]
            for first, last in slices(at):
                features = text_features(data, at[first : last + 1], [column[first:last] for column in numbers])
                kept = [column.slice(first, last - first) for column in batch.columns[len(metadata) + 1 :]]
                yield pa.RecordBatch.from_arrays([*kept, *each(*features)], [*batch.schema.names[len(metadata) + 1 :], *names])
    return run


def _inputs(docs: DataFrame, metadata: tuple[str, ...], *others: str) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(f"_{name}") for name in metadata), "text", *others)


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), most_rows: int = 20_000, factors: int = 8, seed: int = 1) -> QualityModel:
    """Learns ``label`` (0 or 1) of ``labels`` from the texts of ``docs``; both have ``doc_id``.

    At most about ``most_rows`` labelled documents, chosen by a hash of their id, teach the model. Rows with a null id
    or label are ignored, and an id that is labelled both ways counts as 1. ``metadata`` names numeric columns of
    ``docs`` to learn from as well; null counts as 0. Without labels of both kinds, the model predicts the rate that it saw (0.5 if none).
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    # The sample is bounded, so it goes to the texts and no text is shuffled.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    lists = lambda numbers, values, at: [pa.ListArray.from_arrays(at.astype(np.int32), pa.array(x)) for x in (numbers, values)]
    rows = _inputs(docs.join(chosen, "doc_id"), metadata, "label").mapInArrow(
        _over_texts(lists, metadata, ["numbers", "features"]), "label double, numbers array<bigint>, features array<double>")
    rows = stored(rows.repartition(8), "labelled")
    seen = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    size = feature_count(metadata)
    if len(seen) < 2:
        rate = min(max(next(iter(seen), 0.5), 1e-3), 1 - 1e-3)
        return QualityModel(float(np.log(rate / (1 - rate))), np.zeros(size), np.zeros((size, factors)), metadata)
    vector = F.udf(lambda numbers, values: Vectors.sparse(size, numbers, values), VectorUDT())
    machine = FMClassifier(factorSize=factors, stepSize=0.1, miniBatchFraction=0.3, maxIter=100, seed=seed)
    fitted = machine.fit(rows.select("label", vector("numbers", "features").alias("features")))
    return QualityModel(fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray(), metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the probability of label 1) of each document.

    Reads nothing but the whole text and the metadata that the model was fitted with. Null and empty texts are scored by
    their length of 0. Repeated rows each get a row, and an empty table gives none.
    """
    score = lambda *features: [pa.array(probabilities(model, *features))]
    rows = _inputs(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), model.metadata, "doc_id")
    return rows.mapInArrow(_over_texts(score, model.metadata, ["score"]), "doc_id bigint, score double")
