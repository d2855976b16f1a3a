"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 is harmless and higher ones are worse.  One weight
vector over sparse text features serves all grades, and ordered thresholds
part them: P(grade > k) = sigmoid(w x - t_k).  The expected severity is the
sum of these over k.  Features are the words of a text and their first letters,
each counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents, stored
from gridframe.llm.shingles import mix, slices, word_hashes

# The model is fitted on at most so many labelled documents, and on the features that say most about the grade.
LABELLED_ROWS = 12_000
FEATURES = 3000
# Lengths in bytes of the word beginnings that are features of their own; 0 is the whole word.
HEADS = (0, 4, 5)
# White space and ASCII punctuation part words here.
_PARTS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature), each pair once; only features in the sorted array ``known`` if given."""
    rows, features = [], []
    marks = None
    if known is not None:
        marks = np.zeros(1 << 20, bool)
        marks[known & 0xFFFFF] = True
    for head in HEADS:
        hashes, owner = word_hashes(texts, _PARTS, head)
        found = mix(hashes + np.uint64(head)).view(np.int64)
        if known is not None:
            likely = np.flatnonzero(marks[found & 0xFFFFF])
            likely = likely[np.isin(found[likely], known)]
            found, owner = found[likely], owner[likely]
        rows.append(owner)
        features.append(found)
    row, feature = np.concatenate(rows), np.concatenate(features)
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
    return row[new], feature[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class SeverityModel:
    """Shared ``weights`` of the sorted ``features`` and the ascending ``thresholds`` between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and k."""
        row, feature = text_features(texts, self.features)
        score = np.bincount(row, self.weights[np.searchsorted(self.features, feature)], minlength=len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def fit_severity(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, steps: int = 400,
                 penalty: float = 2e-4) -> SeverityModel:
    """Fit by gradient descent (Adam) on the likelihood of the grades 0, 1, 2 ...

    ``rows`` and ``features`` pair the documents with what they hold.
    """
    known, column = np.unique(features, return_inverse=True)
    levels = max(int(grades.max(initial=0)), 1)
    share = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log((1 - share) / share))
    # The gaps between thresholds are fitted by their logarithm, so they stay ordered.
    params = np.concatenate([np.zeros(len(known)), start[:1], np.log(np.diff(start).clip(0.05))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    grade = grades.astype(np.int64)
    place = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, gaps = params[:len(known)], np.exp(params[len(known) + 1:])
        thresholds = params[len(known)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[column], minlength=len(grade))
        upper = np.concatenate([np.ones((len(grade), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grade), 1))], 1)
        slope = upper * (1 - upper)
        chance = (upper[place, grade] - upper[place, grade + 1]).clip(1e-9)
        toward = (slope[place, grade] - slope[place, grade + 1]) / chance / max(len(grade), 1)
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grade, slope[place, grade] / chance)
        np.add.at(by_threshold, grade + 1, -slope[place, grade + 1] / chance)
        by_threshold = by_threshold[1:-1] / max(len(grade), 1)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            penalty * weights - np.bincount(column, toward[rows], minlength=len(known)), later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(params[len(known) + 1:])
    return SeverityModel(known, params[:len(known)], params[len(known)] + np.concatenate([[0.0], np.cumsum(gaps)]))


def train_severity(docs: DataFrame, labels: DataFrame, grade: str, labelled_rows: int = LABELLED_ROWS) -> SeverityModel:
    """Fit on a fixed sample of at most ``labelled_rows`` labelled documents.

    Rows without a grade are not used.  Without any labelled document the
    model calls everything harmless.
    """
    sample = labels.where(F.col(grade).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.greatest(F.col(grade).cast("int"), F.lit(0)).alias("grade")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "grade").limit(labelled_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "grade", "text")

    def pairs(known: np.ndarray | None):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2):
                row, feature = text_features(batch.column(2), known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(feature)], ["doc_id", "grade", "feature"])
        return find

    schema = "doc_id long, grade int, feature long"
    held = texts.mapInArrow(pairs(None), schema)
    spread = sample.agg(F.avg("grade"), F.var_pop("grade"), F.count("*")).first()
    if not spread[2] or not spread[1]:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([30.0]))
    counts = held.groupBy("feature").agg(F.count("*").alias("n"), F.sum("grade").alias("total")).where("n >= 3")
    pull = F.abs(F.col("total") - F.col("n") * spread[0]) / F.sqrt(F.col("n") * spread[1])
    known = np.array([r[0] for r in counts.orderBy(F.desc(pull), "feature").limit(FEATURES).select("feature").collect()], np.int64)
    chosen = texts.mapInArrow(pairs(np.sort(known)), schema).unionByName(
        sample.select("doc_id", "grade", F.lit(None).cast("long").alias("feature")))

    def fit(table: pa.Table) -> pa.Table:
        _, row = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)
        grades = np.zeros(row.max() + 1, np.int64)
        grades[row] = table.column("grade").to_numpy()
        held = np.flatnonzero(table.column("feature").is_valid().to_numpy())
        model = fit_severity(row[held], table.column("feature").drop_null().to_numpy(), grades)
        return pa.table({"feature": pa.array([*model.features.tolist(), *[None] * len(model.thresholds)], pa.int64()),
                         "value": np.concatenate([model.weights, model.thresholds])})

    # The bounded sample is fitted in one task; only the weights and thresholds reach the driver.
    fitted = chosen.withColumn("task", F.lit(0)).groupBy("task").applyInArrow(fit, "feature long, value double").collect()
    weights = sorted((r.feature, r.value) for r in fitted if r.feature is not None)
    return SeverityModel(np.array([f for f, _ in weights], np.int64), np.array([w for _, w in weights]),
                         np.sort([r.value for r in fitted if r.feature is None]))


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` and ``toxic`` (severity of a half or more) of every document.

    Whole texts are read.  A null or empty text has the severity of a text
    without any known feature.  Repeated rows are graded one by one.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            severity = model.above(batch.column(1)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(severity), pa.array(severity >= 0.5)], ["doc_id", "severity", "toxic"])

    key = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {key}, severity double, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` whose expected severity is under a half, as they are."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            yield batch.filter(pa.array(model.above(batch.column(place)).sum(axis=1) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def grade_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The severity of every stored document, learned from the stored labels."""
    docs = documents(spark, root, "doc_id", "text")
    return grade_severity(docs, train_severity(docs, stored(spark, root, "labels", "doc_id", "toxic"), "toxic"))
