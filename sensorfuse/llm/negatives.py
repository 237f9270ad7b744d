"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

An anchor's positives are the rows of its own label with the highest inner products. For each
of them, the negatives are the best rows of other labels whose score lies in a window below
the positive's.

With one more component, all rows get the length of the longest, and a window of scores
becomes a window of distances from the anchor. A tree of split points then rules out most
rows. Every row belongs to its nearest split point, level by level. Each node keeps the range
of distances between every split point and the rows of each of its siblings, so a sibling
whose ranges cannot meet the anchor's window is left out with all its rows. The rows in the
remaining leaves are scored exactly.

The split points come from a sample of at most ``SAMPLE`` rows; ranges and leaves cover all
rows. An anchor searches its own leaf first, which narrows its windows for the others. Where
vectors are so spread that ranges rule out little, every anchor meets every leaf.

Rows with a null id or label, a null vector, or a null or non-finite component take no part.
Rows that share an id count once, with the smallest label and vector. Shorter vectors count as
if zeros followed. Ties go to the smaller id. Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise, python_workers
from sensorfuse.llm.vectors import distances, finite, list_column, matrix, scaled_to_whole, search_groups

SAMPLE = 16_384
SPLITS = 12
# Rows a leaf should hold.
LEAF = 4096
# Share of the greatest length by which rounding may move a distance.
SLACK = 1e-7
ANY_SCORE = (-(2**62), 2**62)

FOUND_SCHEMA = "anchor_id long, place int, vec_id long, score long"


class SplitTree:
    """Split points by level, and how far the rows below each are from its siblings."""

    def __init__(self, sample: np.ndarray, leaf: float):
        """Split until about ``leaf`` rows of the sample share a leaf."""
        self.splits: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 - the leaf's number
        self.leaves = 0
        self.root = self._grow(sample, leaf)
        self.near = [np.full((len(s), len(s)), np.inf) for s in self.splits]
        self.far = [np.full((len(s), len(s)), -np.inf) for s in self.splits]

    def _grow(self, rows: np.ndarray, leaf: float) -> int:
        points = self._spread(rows, min(SPLITS, 1 + int(len(rows) / leaf))) if len(rows) > leaf else []
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.splits)
        self.splits.append(rows[points])
        self.children.append([])
        nearest = distances(rows, rows[points]).argmin(1)
        self.children[node] = [self._grow(rows[nearest == i], leaf) for i in range(len(points))]
        return node

    @staticmethod
    def _spread(rows: np.ndarray, number: int) -> list[int]:
        """Up to ``number`` rows that are far from each other, each the farthest from those before."""
        points, gap = [0], distances(rows, rows[:1])[:, 0]
        while len(points) < number and gap.max() > 0:
            points.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(rows, rows[points[-1:]])[:, 0])
        return points

    def _descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node with the numbers of the rows below it, their distances and nearest split points."""
        below = [(self.root, np.arange(len(rows)))]
        while below:
            node, own = below.pop()
            far = distances(rows[own], self.splits[node]) if node >= 0 else np.zeros((len(own), 1))
            nearest = far.argmin(1)
            yield node, own, far, nearest
            if node >= 0:
                parts = ((child, own[nearest == i]) for i, child in enumerate(self.children[node]))
                below += [part for part in parts if len(part[1])]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(rows), np.int32)
        for node, own, _, _ in self._descend(rows):
            if node < 0:
                leaves[own] = -1 - node
        return leaves

    def widen(self, rows: np.ndarray) -> None:
        """Let the ranges cover these rows."""
        for node, _, far, nearest in self._descend(rows):
            for i in np.unique(nearest) if node >= 0 else ():
                self.near[node][:, i] = np.minimum(self.near[node][:, i], far[nearest == i].min(0))
                self.far[node][:, i] = np.maximum(self.far[node][:, i], far[nearest == i].max(0))

    def reached(self, anchors: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> list[list[int]]:
        """The leaves that may hold rows at a distance between ``nearest`` and ``farthest`` of each anchor."""
        leaves: list[list[int]] = [[] for _ in anchors]
        below = [(self.root, np.arange(len(anchors)))]
        while below:
            node, own = below.pop()
            if node < 0:
                for i in own:
                    leaves[i].append(-1 - node)
                continue
            to_split = distances(anchors[own], self.splits[node])[:, :, None]
            least = np.maximum(to_split - self.far[node], self.near[node] - to_split).max(1)
            most = (to_split + self.far[node]).min(1)
            meets = (least <= farthest[own, None]) & (most >= nearest[own, None])
            below += [(child, own[meets[:, i]]) for i, child in enumerate(self.children[node]) if meets[:, i].any()]
        return leaves


def _even(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that gives all of them the same length."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def _measured(table: DataFrame, tree: SplitTree, width: int, length: float) -> SplitTree:
    """Widen the tree's ranges to all rows; each task sends one pair of ranges per node."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.widen(_even(matrix(batch["vector"], width), length))
        for node, (near, far) in enumerate(zip(tree.near, tree.far, strict=True)):
            places = np.arange(near.size)
            yield pa.RecordBatch.from_pydict({"node": np.full(near.size, node), "place": places, "near": near.ravel(), "far": far.ravel()})

    ranges = table.select("vector").mapInArrow(measure, "node long, place long, near double, far double")
    for r in ranges.groupBy("node", "place").agg(F.min("near"), F.max("far")).collect():
        tree.near[r[0]].flat[r[1]], tree.far[r[0]].flat[r[1]] = r[2], r[3]
    return tree


def _in_windows(width: int, k: int, same_label: bool) -> Callable:
    """Answers each anchor's windows with the ``k`` best rows of a part."""

    def opened(held: pa.Table) -> Callable:
        ids, labels, vectors = held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"], width)

        def answer(anchors: pa.RecordBatch) -> pa.RecordBatch:
            scores = matrix(anchors["vector"], width) @ vectors.T
            found: list[tuple] = [(np.zeros(0, np.int64),) * 4]
            windows = zip(anchors["least"].to_pylist(), anchors["most"].to_pylist(), strict=True)
            for own, label, own_scores, (least, most) in zip(
                anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), scores, windows, strict=True
            ):
                fit = np.flatnonzero(((labels == label) == same_label) & (ids != own))
                for place, (low, high) in enumerate(zip(least, most, strict=True)):
                    rows = fit[(own_scores[fit] >= low) & (own_scores[fit] <= high)]
                    if len(rows) > k:  # with all ties of the last
                        rows = rows[own_scores[rows] >= np.partition(own_scores[rows], -k)[-k]]
                    rows = rows[np.lexsort((ids[rows], -own_scores[rows]))[:k]]
                    found.append((np.full(len(rows), own), np.full(len(rows), place), ids[rows], own_scores[rows].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])],
                names=["anchor_id", "place", "vec_id", "score"],
            )

        return answer

    return opened


def _ranked(found: DataFrame, k: int) -> DataFrame:
    ranked = found.selectExpr("*", "row_number() over (partition by anchor_id, place order by score desc, vec_id) rank")
    return ranked.where(F.col("rank") <= k)


class _Rows:
    """All rows in the leaves of their tree."""

    def __init__(self, vectors: DataFrame):
        size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        number, longest, width = vectors.agg(F.count("*"), F.max(size), F.max(F.size("vector"))).first()
        width, length = width or 0, float(longest or 0) ** 0.5
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
        sample = _even(matrix(sample["vector"], width), length)
        tree = SplitTree(sample, LEAF * len(sample) / max(number, 1))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = tree.leaf_of(_even(matrix(batch["vector"], width), length))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "group"])

        self.table = materialise(vectors.mapInArrow(place, "vec_id long, label long, vector array<double>, group int"), "negatives")
        self.tree, self.width, self.length = _measured(self.table, tree, width, length), width, length

    def _elsewhere(self, anchors: DataFrame) -> DataFrame:
        """One row per anchor and leaf that may hold scores within its windows, but for its own leaf."""
        tree, width, length = self.tree, self.width, self.length

        def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch["vector"], width)
                squares = (vectors**2).sum(1) + length**2
                low = np.array([min(x) for x in batch["least"].to_pylist()], float)
                high = np.array([max(x) for x in batch["most"].to_pylist()], float)
                nearest, farthest = (np.sqrt(np.maximum(squares - 2 * s, 0)) for s in (high, low))
                even = np.column_stack([vectors, np.zeros(len(vectors))])
                leaves = tree.reached(even, nearest - SLACK * length, farthest + SLACK * length)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=[*batch.schema.names, "leaves"])

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
        everywhere = anchors.mapInArrow(reach, f"{fields}, leaves array<int>").withColumnRenamed("group", "own")
        return everywhere.select("*", F.explode("leaves").alias("group")).where("group != own").drop("leaves", "own")

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows in each window (from ``least`` to ``most``) of each anchor."""
        search = _in_windows(self.width, k, same_label)
        first = materialise(search_groups(self.table, anchors, search, FOUND_SCHEMA), "negatives")
        # k rows found make their last score the least that counts
        last = _ranked(first, k).where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id"))
        last = last.agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("last"))
        raised = F.transform("least", lambda x, i: F.greatest(x, F.try_element_at("last", i)))
        narrowed = anchors.join(last, "vec_id", "left").withColumn("least", F.when(F.col("last").isNull(), F.col("least")).otherwise(raised))
        more = search_groups(self.table, self._elsewhere(narrowed.select(anchors.columns)), search, FOUND_SCHEMA)
        return materialise(_ranked(first.union(more), k), "negatives")


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its ``positives``, up to ``negatives`` rows of other labels, ranked from 1.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells anchors by ``vec_id``.
    Scores are inner products of the vectors times ``scale``, rounded down. A negative's score lies
    between the two percentages of ``window`` of the positive's.
    """
    python_workers(rows.sparkSession)
    sound = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    sound = sound.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    single = sound.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    vectors = materialise(single.select("vec_id", "row.label", scaled_to_whole("row.embedding", scale).alias("vector")), "negatives")
    held = _Rows(vectors)

    def limits(low: Column, high: Column) -> list[Column]:
        return [low.alias("least"), high.alias("most")]

    anchors = held.table.where(is_anchor)
    near = held.best(anchors.select("*", *limits(*(F.array(F.lit(s)) for s in ANY_SCORE))), positives, same_label=True)
    # positives in the order of their rank, with the scores that their negatives may have
    paired = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positive"))
    least = F.transform("positive", lambda p: F.ceil(p["score"] * F.lit(window[0]).cast("decimal(3,0)") / 100).cast("long"))
    most = F.transform("positive", lambda p: F.floor(p["score"] * F.lit(window[1]).cast("decimal(3,0)") / 100).cast("long"))
    asking = anchors.join(paired.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(anchors["*"], *limits(least, most))
    hard = held.best(asking, negatives, same_label=False)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
