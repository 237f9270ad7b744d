"""Exact nearest vectors by inner product, with distances to pivots ruling out candidates.

Each vector's distances to a few pivots are computed once. By the triangle inequality,
the largest difference between the pivot distances of a query and a candidate is the
least distance they can have, which bounds their inner product from above. Candidates
are evaluated in order of that bound, until no bound left can reach the worst score kept.

Vectors form groups by their nearest pivot. A query first searches its own group. The worst
score kept there then rules out whole groups, by the range of their pivot distances, and only
the others are searched. Where vectors are so spread that bounds rule out little, every query
meets every group, and the copies of queries grow with their number times the table's size;
each candidate travels once in any case. Scores are exact while they stay below 2^53.

Rows with a null id, a null vector, or a null or non-finite component take no part. Rows
that share an id count once, with the smallest vector. Shorter vectors count as if zeros
followed. Ties go to the smaller id. No queries or no candidates give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm import vectors
from sensorfuse.llm.tables import materialise, python_workers
from sensorfuse.llm.vectors import distances, finite, list_column, matrix, scaled_to_whole, search_groups

PIVOTS = 32
# Candidates evaluated first, and by how much each later step is larger.
STEP, GROWTH = 512, 8
# Share of a distance by which rounding may move it.
SLACK = 1e-12

RESULT_SCHEMA = "query_id long, vec_id long, score long"
TABLE_SCHEMA = "vec_id long, vector array<double>, to_pivots array<double>, group int"


def with_pivot_distances(rows: DataFrame, pivots: np.ndarray, groups: int) -> DataFrame:
    """Add ``to_pivots``, and as ``group`` the nearest of the first ``groups`` pivots, to rows (``vec_id``, ``vector``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(matrix(batch["vector"], pivots.shape[1]), pivots)
            group = pa.array(far[:, :groups].argmin(1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(far), group], names=[*batch.schema.names, "to_pivots", "group"])

    return rows.mapInArrow(measure, TABLE_SCHEMA)


def best_by_bound(query: np.ndarray, candidates: np.ndarray, bounds: np.ndarray, ids: np.ndarray,
                  k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates, evaluated from the highest bound down.

    Candidates whose bound is below ``least`` take no part.
    """
    left, step = np.flatnonzero(bounds >= least), STEP
    best_ids, best = ids[:0], bounds[:0]
    while len(left):
        order = np.argpartition(-bounds[left], step) if len(left) > step else np.arange(len(left))
        now, left = left[order[:step]], left[order[step:]]
        # picking many rows costs more than reading them all
        scores = (candidates @ query)[now] if GROWTH * len(now) > len(candidates) else candidates[now] @ query
        if len(best) == k:
            now, scores = now[scores >= best[-1]], scores[scores >= best[-1]]
        best_ids, best = np.append(best_ids, ids[now]), np.append(best, scores)
        kept = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[kept], best[kept]
        if len(best) == k:
            left = left[bounds[left] >= best[-1]]
        step *= GROWTH
    return best_ids, best


def _best_of(width: int, k: int) -> Callable:
    """Answers queries with their best of one part of the candidates."""

    def opened(held: pa.Table) -> Callable:
        ids, candidates = held["vec_id"].to_numpy(), matrix(held["vector"], width)
        norms = (candidates**2).sum(1)
        far = matrix(held["to_pivots"], len(held["to_pivots"][0])).T.copy()
        farthest, gap, single = far.max(0), np.empty_like(far), None

        def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal single
            asked, near = matrix(queries["vector"], width), matrix(queries["to_pivots"], len(far))
            own_norms, found = (asked**2).sum(1), [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
            small = max(norms.max(), own_norms.max()) < 1 << 24  # single precision is exact up to there, and faster
            if small and single is None:
                single = candidates.astype(np.float32)
            rows, asked = (single, asked.astype(np.float32)) if small else (candidates, asked)
            for own, query, norm, to_pivots, least in zip(
                queries["vec_id"].to_numpy(), asked, own_norms, near, queries["least"].to_numpy(), strict=True
            ):
                np.abs(np.subtract(far, to_pivots[:, None], out=gap), out=gap)
                apart = np.maximum(gap.max(0) - SLACK * (farthest + to_pivots.max()), 0)
                bounds = ((norm + norms) * (1 + SLACK) - apart**2) / 2
                bounds[ids == own] = np.nan  # below any score
                best_ids, best = best_by_bound(query, rows, bounds, ids, k, least)
                found.append((np.full(len(best), own), best_ids, best))
            query_ids, best_ids, best = (np.concatenate(c) for c in zip(*found, strict=True))
            return pa.RecordBatch.from_pydict({"query_id": query_ids, "vec_id": best_ids, "score": best.astype(np.int64)})

        return answer

    return opened


def _ranked(found: DataFrame, k: int) -> DataFrame:
    # one value per query and rank: sorted by score, then by id
    ranked = found.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) rank")
    return ranked.where(F.col("rank") <= k)


def _elsewhere(queries: DataFrame, table: DataFrame, pivots: int) -> DataFrame:
    """One row per query and other group whose best possible score reaches the query's ``least``."""
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    edges = [f(F.col("to_pivots")[i]) for f in (F.min, F.max) for i in range(pivots)]
    shells = np.array([list(r) for r in table.groupBy("group").agg(F.max(size), *edges).collect()], float).reshape(-1, 2 + 2 * pivots)
    groups, longest, near, far = shells[:, 0].astype(int), shells[:, 1], shells[:, 2 : 2 + pivots], shells[:, 2 + pivots :]

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_pivots = matrix(batch["to_pivots"], pivots)[:, None]
            apart = np.maximum(near - to_pivots, to_pivots - far) - SLACK * (far + to_pivots).max(2, keepdims=True)
            norms = np.array([sum(x * x for x in v) for v in batch["vector"].to_pylist()])
            bounds = ((norms[:, None] + longest) * (1 + SLACK) - np.maximum(apart.max(2), 0) ** 2) / 2
            own = batch["group"].to_numpy()
            reached = (bounds >= batch["least"].to_numpy()[:, None]) & (groups != own[:, None])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([groups[r] for r in reached], pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "groups"])

    found = queries.mapInArrow(reach, f"{TABLE_SCHEMA}, least double, groups array<int>")
    return found.select("vec_id", "vector", "to_pivots", F.explode("groups").alias("group"), "least")


def exact_top_k(rows: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """Each query's ``k`` best other rows of ``rows`` (``vec_id``, ``embedding``), ranked from 1.

    ``is_query`` tells queries by ``vec_id``. Scores are inner products of the vectors
    times ``scale``, rounded down.
    """
    python_workers(rows.sparkSession)
    sound = rows.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
    single = sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    single = materialise(single.select("vec_id", scaled_to_whole("embedding", scale).alias("vector")), "top_k")
    number, width = single.agg(F.count("*"), F.max(F.size("vector"))).first()
    spread = single.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(spread["vector"], width or 0) if number else np.zeros((1, 0))
    groups = min(len(pivots), math.ceil(max(number, 1) / vectors.BLOCK))
    table = materialise(with_pivot_distances(single, pivots, groups), "top_k")
    search = _best_of(width or 0, k)
    queries = table.where(is_query)
    near = materialise(search_groups(table, queries.withColumn("least", F.lit(float("-inf"))), search, RESULT_SCHEMA), "top_k")
    worst = _ranked(near, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    others = queries.join(worst, "vec_id", "left").select(*queries.columns, F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    more = search_groups(table, _elsewhere(others, table, len(pivots)), search, RESULT_SCHEMA)
    return _ranked(near.union(more), k).select("query_id", "rank", "vec_id", "score")
