"""Vectors as rows: which are sound, their whole-number form, and searching groups of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise

# Rows of a group that one search holds in memory, and partitions that searches spread over at most.
BLOCK = 4096
MOST_TASKS = 10_000


def finite(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~odd


def scaled_to_whole(vector: Column | str, scale: int) -> Column:
    """Components as the largest whole numbers not above ``scale`` times their value."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, with zeros after shorter ones."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def list_column(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows to points, with relative precision also where both are far away."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in points], 1) if len(points) else np.zeros((len(vectors), 0))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Batches cut where ``group``, ``part`` or ``asks`` changes."""
    for batch in batches:
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in ("group", "part", "asks")]
        changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys]) if len(batch) else np.zeros(0, bool)
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield tuple(key[start] for key in keys), batch.slice(start, end - start)


def search_groups(held: DataFrame, asking: DataFrame, opened: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """Answer questions from the groups that they name.

    ``held`` and ``asking`` have a ``vec_id`` and a ``group``. Each held row travels once: a group
    is dealt into parts of about ``BLOCK`` rows, and its questions go to each part, where they
    stream past the rows. ``opened`` gets a part's rows and returns the function that answers
    a batch of questions with rows of ``schema``.
    """
    sizes = materialise(held.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")), "groups")
    tasks = min(sizes.agg(F.sum("parts")).first()[0] or 1, MOST_TASKS)
    own_part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    rows = held.join(sizes, "group").select(held["*"], own_part.alias("part"), F.lit(False).alias("asks"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    questions = asking.join(sizes, "group").select(asking["*"], every_part.alias("part"), F.lit(True).alias("asks"))
    dealt = rows.unionByName(questions, allowMissingColumns=True).repartition(tasks, "group", "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, gathered, answer = None, [], None
        for (group, part, asks), rows in _runs(batches):
            if place != (group, part):
                place, gathered, answer = (group, part), [], None
            if not asks:
                gathered.append(rows)
            elif gathered:  # a part may get no row
                answer = answer or opened(pa.Table.from_batches(gathered))
                yield answer(rows)

    return dealt.sortWithinPartitions("group", "part", "asks").mapInArrow(search, schema)
