"""Remove passages that already occur in other documents, by content-defined chunks.

A gear hash rolls over each text: every byte value has a random number, and the hash of a
place sums those of the last 16 bytes, each shifted by its distance. Text is cut after
words where the hash falls below a threshold. Those cuts depend on nothing but the bytes
just before them, so text inserted or removed elsewhere does not move them, and two copies
of a passage have the same chunks inside. Where no hash is low for ``MAX_CHUNK_WORDS`` words,
as when one word repeats without end, the text is cut there.

Neighbouring chunks that together have just ``MIN_WORDS`` words or more form a passage,
known by a digest of them all in order. Passages overlap: one starts and one ends at every
cut. A passage stays in the document with the smallest id that holds it, at its first place
there, and is removed everywhere else. So words go only as part of a passage that stood
elsewhere as a whole, never because their phrases are common. The first and last words of
a copied text can lie in chunks that also hold other text, and stay.

A null text stays null. A text without a cut is one chunk. Rows without an id stay whole
and are not compared. Rows that share an id count as one document. Other columns are kept.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise, python_workers

# On average a chunk has this many words.
CHUNK_WORDS = 4
MAX_CHUNK_WORDS = 24
MIN_WORDS = 20

# Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15

GEAR = np.random.default_rng(42).integers(1 << 16, size=256, dtype=np.uint16)

# Short texts are joined and cut together, about so many bytes at once. Between them stands a byte that
# UTF-8 never uses, which adds nothing to the hash, often enough that no hash reaches the text before.
BLOCK = 1 << 18
NO_TEXT = 0xC1
GAP = bytes([NO_TEXT]) * 15
GEAR[NO_TEXT] = 0


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Neighbouring texts joined by ``GAP``: their first and last row, end exclusive, the joined text and where each starts."""
    texts = texts.cast(pa.binary())
    so_far = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = [*(np.flatnonzero(np.diff(so_far // BLOCK)) + 1).tolist(), len(texts)]
    for first, end in zip([0, *ends], ends, strict=False):
        own = [text or b"" for text in texts[first:end].to_pylist()]
        yield first, end, GAP.join(own), np.cumsum([0, *(len(text) + len(GAP) for text in own[:-1])])


def cuts(text: bytes) -> np.ndarray:
    """The ends of the chunks of UTF-8 text; of joined texts, also the ends of the gaps."""
    data = np.frombuffer(text, np.uint8)
    rolled = GEAR[data]
    for reach in (1, 2, 4, 8):
        rolled[reach:] += rolled[:-reach] << reach
    after_word = (data == 32) | ((data >= 9) & (data <= 13))
    # scripts of characters with three or more bytes do not part words by blanks
    after_word[2:] |= (data[:-2] >= 0xE0) & (data[2:] >= 0x80)
    gap = data == NO_TEXT
    edge = np.ones(len(data), bool)
    edge[:-1] = gap[1:] != gap[:-1]
    places = np.flatnonzero(after_word | edge)
    low = edge[places] | (rolled[places] < (1 << 16) // CHUNK_WORDS)
    order = np.arange(len(places))
    since_cut = order - np.maximum.accumulate(np.where(low, order, -1))
    return places[since_cut % MAX_CHUNK_WORDS == 0] + 1


def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ends and the 64-bit digests of the chunks of a text."""
    from xxhash import xxh64_intdigest

    ends = cuts(text)
    digests = [xxh64_intdigest(text[a:b]) for a, b in pairwise([0, *ends.tolist()])]
    return ends, np.array(digests, np.uint64).view(np.int64)


def passages(text: bytes, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts, ends and digests of the passages of a text, or of texts joined by ``GAP``.

    Each is the shortest run of chunks with ``min_words`` words from its start on, or up to
    its end. Together those that lie in a copied run of chunks cover all of it. A digest is a
    polynomial in the chunks' digests, taken from running sums: its cost does not depend on
    the length of the passage.
    """
    ends, digests = chunks(text)
    bounds = np.append(0, ends)
    data = np.frombuffer(text, np.uint8)
    gap = data == NO_TEXT
    blank = (data == 32) | ((data >= 9) & (data <= 13)) | gap
    after_word = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    # a word counts from behind its blank on, and the last of a text from the text's end on
    words = np.searchsorted(after_word + ~gap[after_word], bounds, side="right")
    words[-1] += not blank[-1:].all()
    of = np.cumsum(np.append(False, gap[bounds[1:] - 1]))
    last = np.searchsorted(words, words + min_words)
    first = np.searchsorted(words, words - min_words, side="right") - 1
    starting = np.flatnonzero(last < len(bounds))
    starting = starting[of[last[starting]] == of[starting]]
    ending = np.flatnonzero(first >= 0)
    ending = ending[(of[first[ending]] == of[ending]) & (last[first[ending]] != ending)]
    a, b = np.append(starting, first[ending]), np.append(last[starting], ending)
    powers, inverses = (
        np.cumprod(np.append(np.uint64(1), np.full(len(ends), x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64))
    )
    sums = np.append(np.uint64(0), np.cumsum(digests.view(np.uint64) * powers[:-1]))
    return bounds[a], bounds[b], ((sums[b] - sums[a]) * inverses[a]).view(np.int64)


def seen_before(of: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether an earlier place of the same text has the same digest; ``of`` numbers the texts."""
    order = np.lexsort((digests, of))  # equal ones stay in order
    same = (np.diff(of[order]) == 0) & (digests[order][1:] == digests[order][:-1])
    seen = np.zeros(len(digests), bool)
    seen[order[1:][same]] = True
    return seen


def passage_digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``digest`` and ``doc_id`` of every passage; once for each document that holds it in one row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for row, _, text, starts in blocks(batch.column(1)):
                places, _, digests = passages(text, min_words)
                of = np.searchsorted(starts, places, side="right") - 1
                new = ~seen_before(of, digests)
                yield pa.RecordBatch.from_arrays([pa.array(digests[new]), pa.array(doc_ids[row + of[new]])], names=["digest", "doc_id"])

    known = docs.where("doc_id is not null and text != ''").selectExpr("cast(doc_id as long) doc_id", "text")
    return known.mapInArrow(cut, "digest long, doc_id long")


def repeated_spans(
    text: bytes, held_before: Collection[int], min_words: int = MIN_WORDS, starts: Collection[int] = (0,), holders: Collection[int] | int = 0
) -> list[tuple[int, int]]:
    """Byte ranges of a text that passages held before, here or elsewhere, cover.

    For joined texts, ``starts`` has their places and ``holders`` the number of the text that
    each digest of ``held_before`` counts for.
    """
    begins, ends, digests = passages(text, min_words)
    held = np.fromiter(held_before, np.int64, len(held_before))
    of = np.append(np.broadcast_to(holders, len(held)), np.searchsorted(starts, begins, side="right") - 1)
    repeated = seen_before(of, np.append(held, digests))[len(held) :]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(begins[repeated].tolist(), ends[repeated].tolist(), strict=True)):
        if spans and spans[-1][1] >= start:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


CLEANED = "text string, removed array<struct<start: long, end: long>>"
_CLEANED_ARROW = pa.struct([
    ("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _without(text: bytes, spans: list[tuple[int, int]]) -> dict:
    """A text without some byte ranges, and those in characters."""
    kept, removed, at, chars = [], [], 0, 0
    for start, end in spans:
        kept.append(text[at:start].decode())
        first = chars + len(kept[-1])
        chars = first + len(text[start:end].decode())
        removed.append({"start": first, "end": chars})
        at = end
    return {"text": "".join([*kept, text[at:].decode()]), "removed": removed}


def _without_repeats(min_words: int):
    """The text is null where nothing was removed."""

    @F.arrow_udf(CLEANED)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, held in batches:
            rows = [{"text": None, "removed": []}] * len(texts)
            for row, end, text, starts in blocks(texts):
                before = held[row:end]
                spans = repeated_spans(text, before.flatten().to_numpy(), min_words, starts, pc.list_parent_indices(before).to_numpy())
                for i, own in groupby(spans, lambda span: bisect_right(starts, span[0]) - 1):
                    stop = starts[i + 1] - len(GAP) if i + 1 < len(starts) else len(text)
                    rows[row + i] = _without(text[starts[i] : stop], [(a - starts[i], b - starts[i]) for a, b in own])
            yield pa.array(rows, _CLEANED_ARROW)

    return clean


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs``, with repeated passages gone from ``text``.

    ``removed`` is added, or replaced: the character ranges of the original text that went.
    """
    python_workers(docs.sparkSession)
    digests = passage_digests(docs, min_words)
    holders = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = materialise(holders.where("first < last").select("digest", "first"), "shared_passages")
    before = digests.join(shared, "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("held"))
    before = materialise(before, "shared_passages").withColumnsRenamed({"doc_id": "holder", "held": "digests"})
    rows = docs.select(F.struct("*").alias("row")).join(before, F.col("row.doc_id") == F.col("holder"), "left")
    text = F.when(F.col("row.doc_id").isNotNull(), F.col("row.text"))
    cleaned = rows.select("row", _without_repeats(min_words)(text, F.col("digests")).alias("cleaned"))
    kept = F.coalesce("cleaned.text", "row.text").alias("text")
    return cleaned.select(
        *(kept if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed"), F.col("cleaned.removed").alias("removed")
    )
