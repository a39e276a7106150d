"""A quality classifier: cumulative-link regression of ordered grades on hashed text.

One weight vector scores a text and ordered thresholds cut the score into grades:
P(grade >= j) = sigmoid(score - threshold_j). A text is described by the distinct words
and word beginnings in it, the share of each byte and the share of words that repeat the
one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import IS_PUNCTUATION, distinct, running_hash, span_hashes, words_of
from ledgerline.llm.tables import columns_of, map_batches

WORD_BITS = 18
#: Bytes of a word's beginning; it stands for all inflected forms.
STEM_BYTES = 4
FEATURES = (1 << WORD_BITS) + 256 + 1
#: Shares are small numbers; this brings them to the size of the other features.
SHARE_SCALE = 30.0


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(index, value) of a text's features."""
    data, start, end = words_of(text, IS_PUNCTUATION)
    total = running_hash(data)
    words = span_hashes(total, start, end)
    stems = span_hashes(total, start, np.minimum(end, start + STEM_BYTES)) ^ np.uint64(1 << 63)
    buckets = distinct((np.concatenate([words, stems]) >> np.uint64(64 - WORD_BITS)).astype(np.int32))
    counts = np.bincount(data, minlength=256)
    present = np.flatnonzero(counts)
    again = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
    return (np.concatenate([buckets, present + (1 << WORD_BITS), [FEATURES - 1]]).astype(np.int32),
            np.concatenate([np.ones(len(buckets)), SHARE_SCALE * counts[present] / max(1, len(data)),
                            [SHARE_SCALE * again]]).astype(np.float32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class OrdinalModel:
    """Weights of the features and the ascending thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= j) for each score (row) and each j from 1."""
        return sigmoid(np.asarray(score)[:, None] - self.thresholds)


def fit_ordinal(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 300,
                rate: float = 0.3, momentum: float = 0.9, common: int = 100) -> OrdinalModel:
    """Maximum likelihood by gradient steps, every grade weighing the same in total.

    Features in more than ``common`` texts learn slower, those in under one text of 400 get
    no weight. Without rows, or with one grade only, all texts score alike and count as the
    top grade.
    """
    levels = int(grades.max()) + 1 if len(grades) else 1
    if levels < 2 or len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.full(max(2, levels - 1), -50.0))
    length = np.array([len(i) for i, _ in texts])
    index, value = (np.concatenate(x) for x in zip(*texts))
    seen, rows = np.bincount(index, minlength=FEATURES), np.arange(len(texts))
    pace = np.where(seen >= max(3, len(texts) // 400), np.sqrt(np.minimum(1, common / np.maximum(seen, 1))), 0)
    weight = 1 / np.bincount(grades, minlength=levels)[grades] / len(np.unique(grades))
    w, speed = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32)
    cut, cut_speed = np.arange(levels - 1) * 2.0 - (levels - 2), np.zeros(levels - 1)
    for _ in range(steps):
        p = sigmoid(np.add.reduceat(value * w[index], np.cumsum(length) - length)[:, None] - cut)  # P(grade > j)
        low = np.where(grades > 0, p[rows, np.maximum(grades - 1, 0)], 1.0)
        high = np.where(grades < levels - 1, p[rows, np.minimum(grades, levels - 2)], 0.0)
        slope = (weight * (1 - low - high)).astype(np.float32)  # of the log likelihood, by the score
        slopes = np.bincount(index, value * np.repeat(slope, length), minlength=FEATURES)
        speed = (momentum * speed + slopes * pace).astype(np.float32)
        w += np.float32(rate) * speed
        inner = weight / np.maximum(low - high, 1e-9)
        by_cut = [(inner * p[:, j] * (1 - p[:, j]) * ((grades == j) * 1.0 - (grades == j + 1))).sum() for j in range(levels - 1)]
        cut_speed = momentum * cut_speed + np.array(by_cut)
        cut = np.maximum.accumulate(cut + rate * cut_speed)
    return OrdinalModel(w, cut)


def train(docs: DataFrame, grades: DataFrame, most_rows: int = 8000) -> OrdinalModel:
    """Fit on at most ``most_rows`` graded texts, picked by a hash of doc_id.

    ``grades`` has doc_id and grade (0, 1, ...); null grades are left out.
    """
    sample = (grades.select(F.col("doc_id").alias("_id"), F.col("grade").cast("int"))
              .dropna().orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    def describe(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for grade, text in zip(batch["grade"], batch["text"]):
                index, value = features(text)
                rows.append((grade, index.tobytes(), value.tobytes()))
            yield columns_of(rows, ["grade", "index", "value"])

    rows = map_batches(chosen.select("grade", "text"), describe, "grade int, index binary, value binary").collect()
    return fit_ordinal([(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32)) for r in rows],
                       np.array([r["grade"] for r in rows], np.int64))


def grade_texts(docs: DataFrame, model: OrdinalModel, at_least: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, that of grade ``at_least`` or better, to every row.

    If no text that the model was fitted to has that grade, the best one known stands in for it.
    A null or empty text is graded as one without features. Existing columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    docs = docs.drop("expected_grade", "tail_probability")

    def grade(batches: Iterator[dict]) -> Iterator[dict]:
        weights, thresholds = shared.value
        for batch in batches:
            scores = np.zeros(len(batch["text"]))
            for i, text in enumerate(batch["text"]):
                index, value = features(text)
                scores[i] = weights[index] @ value
            tails = OrdinalModel(weights, thresholds).at_least(scores)
            yield batch | {"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, min(at_least, tails.shape[1]) - 1]}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, grade, f"{schema}, expected_grade double, tail_probability double")


def rated(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 unusable, 1 readable but toxic, 2 clean."""
    grade: Column = F.when(F.col("quality") == 0, 0).when(F.coalesce("toxic", F.lit(0)) == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


CLEAN = 2


def select_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade all documents by a model of the labelled ones and keep those that are more likely
    clean than not. Keeps all columns and adds ``expected_grade`` and ``tail_probability``."""
    return grade_texts(docs, train(docs, rated(labels)), CLEAN).filter("tail_probability >= 0.5")
