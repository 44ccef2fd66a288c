"""Whitened principal components of embeddings.

Entries are rounded down to whole 64ths first, so that sums and deviations are exact. Spark adds up
the sums and the covariance, one small matrix per task; its largest eigenvalues and their vectors
come from contour integration, and every embedding is projected on them where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.spectrum import largest

COMPONENTS = 32
#: An entry c counts as floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Larger entries leave no room for whole numbers.
MOST = 2.0 ** 46
#: Numbers of a batch that are worked on together.
AT_ONCE = 1 << 20


def whole(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that are complete vectors of ``size`` entries, and these as longs."""
    lengths = column.value_lengths().fill_null(-1).to_numpy()
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    values = values.to_numpy().reshape(-1, size)
    good = (np.abs(values) < MOST).all(axis=1)
    return rows[good], np.floor(STEPS * values[good]).astype(np.int64) + SHIFT


def added_up(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(x)`` over all complete vectors x, with a row of numbers per task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), max(1, AT_ONCE // size)):
                x = whole(batch["vector"].slice(at, max(1, AT_ONCE // size)), size)[1]
                if len(x):
                    total = total + part(x)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size),
                                              "value": total.ravel()})

    kind = "long" if part(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    rows = (vectors.select("vector").mapInArrow(add, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([row["value"] for row in rows])


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every complete vector on the largest principal components, each scaled to variance 1.

    Returns (vec_id, n, deviation, whitened array<double>, explained array<double>,
    identity_error): n vectors were fitted, ``deviation`` is n squared times this one's squared
    distance from their mean (null if that exceeds a long), ``explained`` holds each component's share
    of the variance, and ``identity_error`` is the largest difference between the covariance of all
    whitened vectors and the identity. Components without variance are left out, so there are
    fewer than ``components`` if the vectors have less dimensions or don't spread.

    Vectors that are null, empty, or hold null or non-finite entries or ones beyond MOST are left
    out. So are those of another length than most have. Repeated rows count again. The
    covariance is held by the driver; its size follows the length of the vectors alone."""
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                             F.col(vector_col).alias("vector"))
    usual = (vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    size = usual["size"] if usual else 1

    sums = added_up(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)))
    n = int(sums[-1]) if len(sums) else 0
    total = sums[:-1] if n else np.zeros(size, np.int64)
    near = (total + n // 2) // max(n, 1)  # the mean as a whole number keeps the products exact
    rest = (total - n * near) / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return centred.T @ centred

    covariance = np.zeros((size, size))
    if n:
        covariance = added_up(vectors, size, products).reshape(size, size) / n - np.outer(rest, rest)
    values, axes = largest(covariance, components)
    scaled = axes / np.sqrt(values)
    explained = (values / max(np.trace(covariance), 1e-300)).tolist()
    k = len(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - near) - rest) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    error = 0.0
    if k:
        seen = added_up(vectors, size, moments).reshape(k + 1, k) / n
        error = float(np.abs(seen[:k] - np.outer(seen[k], seen[k]) - np.eye(k)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, AT_ONCE // size)):
                part = batch.slice(at, max(1, AT_ONCE // size))
                rows, x = whole(part["vector"], size)
                apart = n * (x - near) - (total - n * near)
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                offsets = pa.array(np.arange(len(rows) + 1) * k, pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part["vec_id"].take(pa.array(rows)),
                    "deviation": pa.array((apart ** 2).sum(axis=1), mask=~fits),
                    "whitened": pa.ListArray.from_arrays(offsets, pa.array(project(x).ravel()))})

    return vectors.mapInArrow(place, "vec_id long, deviation long, whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings table's whitened components, a row per vector and component."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return white.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("value").alias("whitened"), F.get("explained", "at").alias("explained"),
        "identity_error")
