"""Whiten embeddings: project them on the directions of largest variance, each scaled to variance 1.

Components are scaled and rounded down to whole numbers, so that counts, sums and products add
up exactly in any order. From them come the covariance matrix, as whole numbers, and its
eigenvalues and eigenvectors (see ``spectrum``). Only matrices of the vectors' width reach the
driver. The covariance is over the distinct vectors, each counted once.

Rows with a null vector, or a null or non-finite component, take no part. Repeated rows are
returned as often as they occur. Shorter vectors count as if zeros followed. Directions without
variance are left out, so a table whose vectors are all equal, or an empty one, gives no rows.
Scaled components beyond 10^15 may fail the job, because sums of their products do not fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.spectrum import PLACES, characteristic_polynomial, largest_roots, unit_vectors
from sensorfuse.llm.tables import materialise, python_workers
from sensorfuse.llm.vectors import finite, list_column

# Whole numbers up to here are exact in double precision.
EXACT = 1 << 53
_WHOLE = pa.decimal128(38, 0)


def _whole_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of all products of two columns."""
    largest = int(np.abs(rows.astype(float)).max(initial=0)) + 1
    if largest**2 * len(rows) < EXACT:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64)
    exact = rows.astype(object)
    return exact.T @ exact


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows of ``x``, sums by dimension, and the covariance matrix times the number's square."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = _whole_matrix(batch["x"], width)
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        upper = np.triu_indices(width + 1)
        values = pa.array([Decimal(int(v)) for v in total[upper]], _WHOLE)
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), values], names=["i", "j", "value"])

    sums = vectors.select("x").mapInArrow(add_up, "i long, j long, value decimal(38,0)")
    total = np.zeros((width + 1, width + 1), object)
    for i, j, value in sums.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = total[j, i] = int(value)
    n, s = int(total[0, 0]), total[0, 1:]
    return n, s.tolist(), (n * total[1:, 1:] - np.outer(s, s)).tolist()


def _projected(vectors: DataFrame, n: int, sums: list[int], directions: np.ndarray) -> DataFrame:
    """Add ``deviation`` (n times the distance from the mean, squared) and ``whitened`` to rows with ``x``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole_matrix(batch["x"], len(sums))
            largest = n * int(np.abs(rows.astype(float)).max(initial=0) + 1) + max(map(abs, sums))
            small = largest**2 * len(sums) < 1 << 63
            apart = n * rows.astype(np.int64 if small else object) - np.array(sums, np.int64 if small else object)
            deviation = pa.array([Decimal(int(v)) for v in (apart * apart).sum(1)], _WHOLE)
            whitened = list_column((apart / n).astype(float) @ directions.T)
            kept = [batch[name] for name in batch.schema.names if name != "x"]
            names = [name for name in batch.schema.names if name != "x"]
            yield pa.RecordBatch.from_arrays([*kept, deviation, whitened], names=[*names, "deviation", "whitened"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "x"]
    return vectors.mapInArrow(project, ", ".join([*kept, "deviation decimal(38,0)", "whitened array<double>"]))


def whiten(rows: DataFrame, components: int, scale: int) -> DataFrame:
    """Each row's coordinates on the ``components`` directions of largest variance.

    ``rows`` has ``vec_id`` and ``embedding``. The result has ``vec_id``, ``n`` (number of distinct
    vectors), ``deviation`` (n times the distance from the mean, squared), ``whitened`` and
    ``explained`` (each direction's share of the variance) as arrays, and ``identity_error``, the
    largest difference between the coordinates' covariance and the identity matrix.
    """
    spark = rows.sparkSession
    python_workers(spark)
    sound = rows.select("vec_id", "embedding").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    table = materialise(sound.select("vec_id", whole.alias("x")), "whitening")
    width = table.agg(F.max(F.size("x"))).first()[0] or 0
    table = table.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fitted = materialise(table.select("x").distinct(), "whitening")
    n, sums, matrix = scatter(fitted, width)
    trace = sum(row[i] for i, row in enumerate(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components, trace) if trace else []
    # the matrix is n^2 times the covariance
    deviations = np.array([(r / (n * n << PLACES)) ** 0.5 for r in roots])
    directions = unit_vectors(matrix, roots) / deviations[:, None]
    explained = F.lit([r / (trace << PLACES) for r in roots]).cast("array<double>")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i, len(roots))]
    spread = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]
    measured = _projected(fitted, n, sums, directions).agg(*spread).first() if roots else ()
    error = max((abs(v - (i == j)) for v, (i, j) in zip(measured, pairs, strict=True)), default=0.0)
    result = _projected(table, n, sums, directions) if roots else table.limit(0).select("vec_id", *(
        F.lit(None).cast(t).alias(c) for c, t in (("deviation", "decimal(38,0)"), ("whitened", "array<double>"))))
    return result.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                         F.lit(float(error)).alias("identity_error"))
