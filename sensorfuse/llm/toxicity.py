"""Predict content categories of documents with a chain of linear classifiers.

Categories are predicted in a given order. The model of each category sees the document's
words and the probabilities of all earlier categories. In training, those probabilities
come from models that were fitted without the document at hand, so a later model learns
from predictions as good as it will meet in use.

The features are the presence of each word and of the first letters of longer ones, which
many forms of a word share. Each model picks the features that go most with its category
and fits a logistic regression on them. Training uses at most ``MOST_TRAINING_ROWS``
labelled documents, chosen by a hash of their id, and only their feature numbers come to
one place. Every document is then scored on its whole text, next to its data.

Null texts have no words. Labels that are null, or of documents that do not exist, are
ignored. Without both values of a label among the training rows, a category's probability
is the share of ones, or 0 without any row. Repeated documents are scored once each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import python_workers

CATEGORIES = ["quality", "toxic"]
REJECTED_FROM = 0.5
MOST_TRAINING_ROWS = 6_000
FOLDS = 3
STEM_LETTERS = (4, 5, 6)
MOST_FEATURES = 1_000
LEAST_DOCUMENTS = 4
PENALTY = 3e-5
ITERATIONS = 300

WORD = re.compile(r"[^\W_]+")


def term_numbers(text: str) -> np.ndarray:
    """A number for each distinct word of a text, and for the first letters of its longer words."""
    words = set(WORD.findall(text.lower()))
    terms = words.union(*({f"^{w[:n]}" for w in words if len(w) > n} for n in STEM_LETTERS))
    return np.unique(np.fromiter((crc32(t.encode()) for t in terms), np.uint32, len(terms)).view(np.int32))


@dataclass
class Bags:
    """The terms of several documents: each one's document (from 0) and number."""

    size: int
    owner: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, terms: list[np.ndarray]) -> Bags:
        owner = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms])
        return cls(len(terms), owner, np.concatenate([np.zeros(0, np.int32), *terms]))


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class LinearModel:
    """Weights of chosen terms (in ascending order), of earlier categories, and a constant."""

    constant: float = -30.0
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    earlier: np.ndarray | None = None

    def predict(self, bags: Bags, earlier: np.ndarray) -> np.ndarray:
        score = np.full(bags.size, self.constant)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, bags.term), len(self.terms) - 1)
            known = self.terms[at] == bags.term
            score += np.bincount(bags.owner[known], self.weights[at[known]], minlength=bags.size)
        if self.earlier is not None:
            score += earlier @ self.earlier
        return _probability(score)


def telling_terms(bags: Bags, label: np.ndarray) -> np.ndarray:
    """The terms that depend most on a 0/1 label, by the chi-squared statistic, in ascending order."""
    terms, place = np.unique(bags.term, return_inverse=True)
    used = (label >= 0)[bags.owner]
    held = np.bincount(place[used], minlength=len(terms))
    with_one = np.bincount(place[used], label[bags.owner[used]], minlength=len(terms))
    rows, ones = (label >= 0).sum(), (label == 1).sum()
    expected = held * ones / rows
    spread = expected * (rows - held) * (rows - ones)
    strength = np.where(held >= LEAST_DOCUMENTS, (with_one - expected) ** 2 / np.maximum(spread, 1e-9), -1)
    best = np.argsort(-strength, kind="stable")[:MOST_FEATURES]
    return terms[np.sort(best[strength[best] > 0])]


def fit_linear(bags: Bags, label: np.ndarray, earlier: np.ndarray) -> LinearModel:
    """A logistic regression for the documents with label 0 or 1; others have a negative label."""
    rows = np.flatnonzero(label >= 0)
    share = label[rows].mean() if len(rows) else 0.0
    if share in (0.0, 1.0):
        return LinearModel(constant=30.0 if share else -30.0)
    terms = telling_terms(bags, label)
    inputs = np.zeros((bags.size, len(terms) + earlier.shape[1] + 1), np.float32)
    if len(terms):
        at = np.minimum(np.searchsorted(terms, bags.term), len(terms) - 1)
        known = terms[at] == bags.term
        inputs[bags.owner[known], at[known]] = 1
    inputs[:, len(terms) : -1] = earlier
    inputs[:, -1] = 1
    inputs, wanted = inputs[rows], label[rows].astype(np.float32)
    # gradient descent with momentum; the step follows from the largest curvature
    curve = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):
        curve = inputs.T @ (inputs @ (curve / np.linalg.norm(curve)))
    step = 1 / (np.linalg.norm(curve) / (4 * len(rows)) + PENALTY)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for i in range(ITERATIONS):
        slope = inputs.T @ (_probability(inputs @ ahead) - wanted) / len(rows) + PENALTY * ahead
        before, weights = weights, ahead - step * slope
        ahead = weights + i / (i + 3) * (weights - before)
    return LinearModel(float(weights[-1]), terms, weights[: len(terms)].astype(float), weights[len(terms) : -1].astype(float))


@dataclass
class CategoryChain:
    """The fitted models of all categories, in the order they are predicted."""

    models: dict[str, LinearModel]

    def predict(self, bags: Bags) -> np.ndarray:
        """A column of probabilities for each category."""
        found = np.zeros((bags.size, 0))
        for model in self.models.values():
            found = np.column_stack([found, model.predict(bags, found)])
        return found

    def score(self, text: Column | str) -> Column:
        """A struct column with ``p_<category>`` for each category."""
        names = [f"p_{category}" for category in self.models]

        @F.arrow_udf(", ".join(f"{name} double" for name in names))
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = self.predict(Bags.of([term_numbers(t or "") for t in batch.to_pylist()]))
                yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], names)

        return scores(text)


def train_chain(bags: Bags, labels: dict[str, np.ndarray], fold: np.ndarray) -> CategoryChain:
    """Fit each category on the out-of-fold probabilities of the ones before it."""
    earlier, models = np.zeros((bags.size, 0)), {}
    for category, label in labels.items():
        models[category] = fit_linear(bags, label, earlier)
        unseen = np.zeros(bags.size)
        for k in range(FOLDS if len(models) < len(labels) else 0):
            without = fit_linear(bags, np.where(fold == k, -1, label), earlier)
            unseen = np.where(fold == k, without.predict(bags, earlier), unseen)
        earlier = np.column_stack([earlier, unseen])
    return CategoryChain(models)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
              most_rows: int = MOST_TRAINING_ROWS) -> CategoryChain:
    """Fit the chain on ``docs`` (``doc_id``, ``text``) with 0/1 ``labels`` by ``doc_id``."""
    python_workers(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([term_numbers(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    known = labels.where(F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(*(F.max(F.when(F.col(c).isin(0, 1), F.col(c))).alias(c) for c in categories))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    # at most most_rows narrow rows, whatever the corpus
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", *(F.coalesce(c, F.lit(-1)).cast("int").alias(c) for c in categories), terms("text").alias("terms"))
    sample = rows.toArrow().sort_by("doc_id")
    bags = Bags.of([np.asarray(t.values) for t in sample["terms"]])
    return train_chain(bags, {c: sample[c].to_numpy() for c in categories}, np.arange(bags.size) % FOLDS)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), the probability of each of ``CATEGORIES``, and the verdict ``toxic``."""
    chain = fit_chain(docs, labels, CATEGORIES)
    scored = docs.select(F.struct("*").alias("row"), chain.score("text").alias("scores")).select("row", "scores.*")
    return scored.withColumn("toxic", F.col("p_toxic") >= REJECTED_FROM)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not toxic."""
    return classify(docs, labels).where("not toxic").select("row.*")
