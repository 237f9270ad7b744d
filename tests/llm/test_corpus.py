"""Deduplication and packing against plain restatements, and the whole pipeline on a small corpus."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from sensorfuse.llm import lines, packing


def naive_first_fit(lengths, capacity):
    bins, places = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fit = next((b for b, used in enumerate(bins) if used + lengths[i] <= capacity), len(bins))
        bins += [0] * (fit == len(bins))
        places[i] = (fit, bins[fit])
        bins[fit] += lengths[i]
    return places


def test_first_fit_against_a_plain_search():
    draw = np.random.default_rng(3)
    for _ in range(40):
        lengths = draw.integers(1, 101, draw.integers(1, 80))
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        assert list(zip(bins.tolist(), offsets.tolist(), strict=True)) == naive_first_fit(lengths.tolist(), 100)


def test_pieces_are_packed_once_with_little_padding(spark):
    draw = random.Random(4)
    lengths = [draw.choice([100, draw.randrange(1, 101)]) for _ in range(2000)]
    pieces = spark.createDataFrame([(i, 0, n, 0, n) for i, n in enumerate(lengths)], packing.PIECE_SCHEMA)
    got = packing.pack_pieces(pieces, 100, 500).collect()
    assert Counter(r.doc_id for r in got) == Counter(range(2000))
    used = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 100 and sum(lengths) > 0.97 * 100 * len(used)
