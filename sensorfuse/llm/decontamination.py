"""Find benchmark passages inside training documents.

Texts are normalised to lower-case words. Each run of ``WINDOW`` consecutive words of a
benchmark item is a window; a shorter item is one window. Document words inside any
occurrence of a window are hit.

Items are cut into blocks of half a window, from their first word on, so every window holds a
whole block. One Aho-Corasick automaton over the blocks of all items scans each
document once. Where a block is found, document and item are compared on both sides of it, and
the shared run counts if it is as long as a window. Word places map back to characters of the
original text. The automaton reads words as numbers of a fixed count of digits, so no node has
more than 64 children, however many words the benchmark has.

A benchmark is sent to the tasks in parts of about ``PART`` characters, one after the other.
Each Python worker builds a part's automaton once. With more than one part, the documents are
read once per part, and the runs found are joined by text.

Null texts have no words. Items without words have no window. Items without an id still mark
words as hit but are not listed. Items that repeat count once.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise, python_workers
from sensorfuse.llm.words import original_spans, word_blocks

WINDOW = 13
# A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20
PART = 4_000_000
DIGITS = "".join(map(chr, range(48, 112)))

RUNS = "n_words long, items array<long>, runs array<struct<first: long, last: long, start: long, end: long>>"
_RUN = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_RUNS_ARROW = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.int64())), ("runs", pa.list_(_RUN))])


def digits_of(count: int) -> tuple[int, list[str]]:
    """How many digits the numbers below ``count`` need, and those digits as characters."""
    digits = 1
    while len(DIGITS) ** digits < count:
        digits += 1
    codes = [""]
    for _ in range(digits):
        codes = [code + digit for code in codes[: -(-count // len(DIGITS)) or 1] for digit in DIGITS]
    return digits, codes[:count]


class WindowScanner:
    """Finds windows of items, given as (ids, text), in texts."""

    def __init__(self, items: list[tuple[list[int], str]], window: int = WINDOW):
        import ahocorasick

        numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for ids, text in items:
            words = tuple(numbers.setdefault(w, len(numbers)) for block in word_blocks(text.encode()) for w in block)
            owners[words].update(ids)
        owners.pop((), None)
        self.items = [(words, ids, min(window, len(words))) for words, ids in owners.items()]
        self.digits, self.codes = digits_of(len(numbers))
        self.numbers = numbers
        blocks = defaultdict(list)
        for item, (words, _, least) in enumerate(self.items):
            size = (least + 1) // 2 if least == window else least
            for at in range(0, len(words) - size + 1, size):
                blocks[words[at : at + size]].append((item, at))
        self.automaton = ahocorasick.Automaton()
        for words, places in blocks.items():
            self.automaton.add_word("".join([self.codes[n] for n in words]), (len(words), places))
        self.shortest = min(map(len, blocks), default=0)
        if blocks:
            self.automaton.make_automaton()

    def _blocks(self, numbers: list[int]) -> Iterator[tuple[int, tuple]]:
        """Blocks in a text, with their last digit's place; only runs of known words can hold one."""
        if not self.shortest:
            return
        known = np.array([-1, *numbers, -1]) >= 0
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        for first, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            coded = "".join([self.codes[n] for n in numbers[first:end]])
            for last, found in self.automaton.iter(coded):
                yield last + first * self.digits, found

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Words in ``text``, merged ranges of hit words (end exclusive), and the ids of the items found."""
        numbers = [self.numbers.get(w, -1) for block in word_blocks(text) for w in block]
        ranges, ids = [], set()
        compared: dict[tuple[int, int], int] = {}  # how far each item was compared, by its shift against the text
        for last, (size, places) in self._blocks(numbers):
            end, rest = divmod(last + 1, self.digits)
            if rest:  # digits of neighbouring words
                continue
            for item, at in places:
                shift = end - size - at
                if compared.get((item, shift), -1) >= end:
                    continue
                words, item_ids, least = self.items[item]
                first, after = end - size, end
                while first > max(shift, 0) and numbers[first - 1] == words[first - 1 - shift]:
                    first -= 1
                while after < min(len(numbers), shift + len(words)) and numbers[after] == words[after - shift]:
                    after += 1
                compared[item, shift] = after
                if after - first >= least:
                    ranges.append((first, after))
                    ids |= item_ids
        return len(numbers), merged(ranges), ids - {None}


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch joined."""
    found: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if found and first <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((first, end))
    return found


_built: dict[str, WindowScanner] = {}


def scanner(key: str, items: Broadcast) -> WindowScanner:
    """The scanner of one part of a benchmark; a Python worker keeps the last one it built."""
    if key not in _built:
        _built.clear()
        _built[key] = WindowScanner(items.value)
    return _built[key]


def _runs(text: Column | str, sent: Broadcast) -> Column:
    """A struct column: words, found item ids and hit runs of ``text``, in words and in characters."""
    key = uuid.uuid4().hex

    @F.arrow_udf(RUNS)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for raw in batch.cast(pa.binary()):
                text = raw.as_py() or b""
                n, ranges, ids = scanner(key, sent).scan(text)
                spans = original_spans(text, ranges)
                rows.append({"n_words": n, "items": sorted(ids), "runs": [
                    {"first": a, "last": b, "start": start, "end": end} for (a, b), (start, end) in zip(ranges, spans, strict=True)]})
            yield pa.array(rows, _RUNS_ARROW)

    return runs(text)


def _joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One struct of runs from the runs that each part of a benchmark gave."""
    for batch in batches:
        rows = []
        for parts in batch.to_pylist():
            places = {}
            for run in (run for part in parts for run in part["runs"]):
                places[run["first"]], places[run["last"]] = run["start"], run["end"]
            ranges = merged([(run["first"], run["last"]) for part in parts for run in part["runs"]])
            rows.append({
                "n_words": max(part["n_words"] for part in parts),
                "items": sorted({i for part in parts for i in part["items"]}),
                "runs": [{"first": a, "last": b, "start": places[a], "end": places[b]} for a, b in ranges],
            })
        yield pa.array(rows, _RUNS_ARROW)


def _with_runs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row``, a struct of the documents' columns, and ``found``, what the benchmark's windows hit."""
    spark = docs.sparkSession
    python_workers(spark)
    same = benchmark.where("text is not null").groupBy("text").agg(F.collect_set(F.col("item_id").cast("long")).alias("ids"))
    parts = math.ceil((same.agg(F.sum(F.length("text"))).first()[0] or 1) / PART)

    def part(number: int) -> Broadcast:
        own = same.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == number)
        # an item without an id stands as None
        return spark.sparkContext.broadcast([(r.ids or [None], r.text) for r in own.collect()])

    if parts == 1:
        return docs.select(F.struct("*").alias("row"), _runs("text", part(0)).alias("found"))
    texts = docs.select("text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    found = [materialise(texts.select(digest, _runs("text", part(i)).alias("found")).distinct(), "benchmark_part") for i in range(parts)]
    together = reduce(DataFrame.union, found).groupBy("digest").agg(F.collect_list("found").alias("parts"))
    together = together.select("digest", F.arrow_udf(_joined, RUNS)("parts").alias("found"))
    return docs.select(F.struct("*").alias("row"), digest).join(together, "digest").select("row", "found")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * HIT_SHARE >= n_words)


def _hit_words(found: str) -> Column:
    return F.aggregate(f"{found}.runs", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, hit words, found items, hit spans and whether it is contaminated."""
    found = _with_runs(docs.select("doc_id", "text"), benchmark).withColumn("n_hit", _hit_words("found"))
    spans = F.transform("found.runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return found.select(
        "row.doc_id", "found.n_words", "n_hit", "found.items", spans.alias("spans"),
        is_contaminated(F.col("n_hit"), F.col("found.n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are not contaminated."""
    return _with_runs(docs, benchmark).where(~is_contaminated(_hit_words("found"), F.col("found.n_words"))).select("row.*")
