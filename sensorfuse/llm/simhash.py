"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is the bitwise majority of the 64-bit hashes of a document's word
shingles. Two fingerprints link when at most ``MAX_DISTANCE`` bits differ, and a group
is everything reachable through links.

Links are found with a covering code: pairs of words of the perfect binary Golay code
over the first and second 23 bits of the fingerprint. Every fingerprint has exactly
one code word, its anchor, within the covering radius of 3 bits in each part. A
fingerprint at most d bits away from it can be reached only through anchors within 3+d
bits, with d shared out over the two parts. So each fingerprint is copied to all those
anchors, about 61 of 2^24 for d = 2, and compared there with the fingerprints at home.
No linked pair is missed. Equal fingerprints are merged first, so large groups of
copies add no comparisons, and a fingerprint has at most 2080 others within two bits.

Null and empty texts have no words and the fingerprint zero, which links like any
other. Texts of fewer words than a shingle are one shingle. Repeated rows join the same
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise, python_workers
from sensorfuse.operators.components import component_roots

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# The perfect binary Golay code: length, covering radius and generator polynomial
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
CODE_BITS, RADIUS, GENERATOR = 23, 3, 0b110001110101


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 text, as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).to_pylist()
            yield pa.array([simhash(t or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


@cache
def _syndromes() -> np.ndarray:
    """The remainder of every 23-bit word by the generator: equal within a coset of the code."""
    table = np.zeros(1, dtype=np.int64)
    rest = 1
    for _ in range(CODE_BITS):
        table = np.concatenate([table, table ^ rest])
        rest <<= 1
        if rest >> (CODE_BITS - 12) & 1:
            rest ^= GENERATOR
    return table


@cache
def _steps(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences to the code words that take exactly ``distance`` changed bits to reach.

    For distance 0 these are the words within the radius, else those ``distance``
    beyond it. They are listed by syndrome, with each syndrome's first place and number.
    """
    words = np.arange(1 << CODE_BITS)
    weight = np.bitwise_count(words)
    near = words[weight <= RADIUS] if distance == 0 else words[weight == RADIUS + distance]
    syndrome = _syndromes()[near]
    order = np.argsort(syndrome, kind="stable")
    number = np.bincount(syndrome, minlength=1 << 11)
    return near[order], np.cumsum(number) - number, number


def _reach(words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``words`` and code words reached with exactly ``distance`` changed bits."""
    differences, first, number = _steps(distance)
    syndrome = _syndromes()[words]
    counts = number[syndrome]
    rows = np.repeat(np.arange(len(words)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, words[rows] ^ differences[first[syndrome[rows]] + within]


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors of all fingerprints, for up to ``distance`` changed bits."""
    mask = (1 << CODE_BITS) - 1
    low, high = fingerprints & mask, fingerprints >> CODE_BITS & mask
    found = []
    for d_low in range(distance + 1):
        rows, low_words = _reach(low, d_low)
        for d_high in range(distance + 1 - d_low):
            again, high_words = _reach(high[rows], d_high)
            found.append((rows[again], low_words[again] | high_words << CODE_BITS))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _at_anchors(fingerprints: DataFrame, distance: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, anchor = anchors(values, distance)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[rows])], names=["anchor", "fp"])

    return fingerprints.mapInArrow(place, "anchor long, fp long")


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct non-null values ``fp`` that differ in few bits."""
    home = _at_anchors(fingerprints, 0).withColumnRenamed("fp", "a")
    visiting = _at_anchors(fingerprints, max_distance).withColumnRenamed("fp", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    # Spark takes the copies for as small as the fingerprints that they are made of, and would broadcast them
    return home.hint("merge").join(visiting, "anchor").where(near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the group's smallest document id."""
    python_workers(docs.sparkSession)
    own = materialise(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    distinct = materialise(own.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = component_roots(near_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = materialise(rooted.join(groups, "root").select("fp", "component_id"), "fingerprints")
    return own.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, with all their columns, without all but the smallest id of each group.

    Documents without an id cannot be told apart and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    dropped = materialise(groups.where("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    return docs.join(dropped, "doc_id", "left_anti")
