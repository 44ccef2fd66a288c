"""Document quality by gradient-boosted trees on histograms of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.context_tree import hash_fold
from bracketry.llm.tables import saved
from bracketry.llm.text_statistics import (DIGIT, LOWER, PUNCTUATION, STOP, SYMBOL, UPPER,
                                           duplicate_lines, per_text, repeated_words, repeats,
                                           word_chars)
from bracketry.llm.words import Block, blocks

BINS = 64
TREES = 60
DEPTH = 4
RATE = 0.15
LEAST_CURVATURE = 2.0
SHRINK = 1.0
#: Labelled documents that the trees are fitted on at most, taken by a hash of their id.
TRAINING_ROWS = 40_000
GOOD = 0.7


def statistics(block: Block) -> np.ndarray:
    """One row of features for each text."""
    data, (starts, ends) = block.data, block.spans
    words = np.diff(block.word_offsets)
    n, size = np.maximum(words, 1), np.maximum(np.diff(block.offsets), 1)
    hashes = block.word_hashes()
    later, _ = repeats(hashes, block.text_of_word)
    next_to = np.zeros(len(hashes), bool)
    next_to[1:] = (hashes[1:] == hashes[:-1]) & (np.diff(block.text_of_word) == 0)
    lines, same_lines = duplicate_lines(block)

    def of_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(block.text_of_word[mask], minlength=len(block)) / n

    return np.stack([
        np.log1p(words), word_chars(block) / n, per_text(block, UPPER[data]) / size,
        per_text(block, LOWER[data]) / size, per_text(block, DIGIT[data]) / size,
        per_text(block, SYMBOL[data]) / size, per_text(block, PUNCTUATION[data]) / size,
        per_text(block, data >= 128) / size, of_words(ends - starts <= 3),
        of_words(ends - starts >= 12), of_words(later), of_words(next_to),
        repeated_words(block, hashes) / n, same_lines / np.maximum(lines, 1), lines / n,
        of_words(STOP[data[ends - 1]] if len(ends) else np.zeros(0, bool)),
        of_words(UPPER[data[starts]] if len(ends) else np.zeros(0, bool)),
    ], axis=1).astype(np.float32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            rows = statistics(block)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(block.first, len(block)),
                 pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])
                 .cast(pa.list_(pa.float32()))], names=["doc_id", "features"])


@dataclass
class Forest:
    """Complete trees as arrays: node k has the children 2k + 1 and 2k + 2."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees for the logistic loss; each split is the best of BINS - 1 limits a feature."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = np.log(mean / (1 - mean)), 2 ** DEPTH - 1
    forest = Forest(start, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                    np.zeros((TREES, inner + 1)))
    if len(np.unique(labels)) < 2:
        return forest
    limits = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(v, x) for v, x in zip(limits, rows.T)])
    total = np.full(len(rows), start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for depth in range(DEPTH):
            first, width = 2 ** depth - 1, 2 ** depth
            sums = np.array([[np.bincount((node - first) * BINS + b, v, width * BINS)
                              for b in bins] for v in (slope, curve)])
            left = sums.reshape(2, len(bins), width, BINS).cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left

            def worth(part: np.ndarray) -> np.ndarray:
                return part[0] ** 2 / (part[1] + SHRINK)

            gain = np.where((left[1] >= LEAST_CURVATURE) & (right[1] >= LEAST_CURVATURE),
                            worth(left) + worth(right) - worth(whole), 0)[..., :-1]
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain.max(axis=1) > 1e-9
            feature, cut = np.divmod(best, BINS - 1)
            forest.feature[tree, first:first + width] = feature
            forest.limit[tree, first:first + width] = np.where(split, limits[feature, cut], np.inf)
            cut = np.where(split, cut, BINS)
            node = 2 * node + 1 + (bins[feature[node - first], np.arange(len(rows))]
                                   > cut[node - first])
        ends = node - inner
        forest.leaf[tree] = RATE * np.bincount(ends, slope, inner + 1) / (
            np.bincount(ends, curve, inner + 1) + SHRINK)
        total += forest.leaf[tree][ends]
    return forest


def quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
            text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Probability that a text is labelled good, as (doc_id, held_out, score, predicted).

    Learns from the labelled documents that are not ``held_out`` (an expression of the id column), at
    most TRAINING_ROWS of them;
    ``labels`` has the id column of ``docs`` and 0 or 1 in ``label_col``. A null text counts as empty.
    With labels of one kind, or none, every text has the same score. Repeated rows are scored
    each."""
    held = F.coalesce(held_out, F.lit(True))
    measured = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 F.col(text_col).alias("text"))
                     .mapInArrow(_measure, "doc_id long, features array<float>"), "text-statistics")
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias(id_col), F.col(label_col).cast("int").alias("label"))
    known = known.where(~held).withColumnRenamed(id_col, "doc_id")
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        TRAINING_ROWS).toPandas()
    if len(sample):
        forest = fit_forest(np.stack(sample["features"]), sample["label"].to_numpy(float))
    else:
        forest = fit_forest(np.zeros((0, 1)), np.zeros(0))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
                score = forest.predict(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(score), pa.array((score >= GOOD).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    scored = measured.mapInArrow(judge, "doc_id long, score double, predicted int")
    if id_col != "doc_id":
        scored = scored.withColumn(id_col, F.col("doc_id"))
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the documents table; one fold in four is held out from training."""
    return quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                   spark.read.parquet(f"{sf_dir}/labels.parquet"), hash_fold("doc_id", 4) == 2)
