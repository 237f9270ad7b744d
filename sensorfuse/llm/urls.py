"""Judge urls by allow and block rules held in a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.org/en/``. It fits the host
and its subdomains, for paths that start with the rule's. The longest fitting rule gives
the verdict; at equal length a block wins. A url that no rule fits is on no list and is
allowed.

The keys a url can be listed under are few: for each shape of rule (labels of the host,
letters of the path) it has one. All such keys of the corpus form the universe. The first
filter holds the listed keys, the second the other keys of the universe that the first
lets through by chance, the third the listed keys that pass the second, and so on until
none is left over. For every key of the universe the first filter that rejects it tells
exactly whether it is listed. The filters travel inside the query as constants, so urls
are judged in the scan, without a join. Their size follows the list, not the corpus, and
is checked.

Null urls and urls without ``://`` have an empty host and path. An empty list allows
everything. Repeated pages are judged once each, and other columns of the pages are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise

MOST_HASHES = 24
# Keys of one cascade, whose filters travel with every task; longer lists get several, used one after the other.
CASCADE_KEYS = 4_000_000


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host with lower-case A-Z, and the path without query and fragment."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


@dataclass(frozen=True)
class BloomFilter:
    """Bits as 64-bit words in a constant array; ``seed`` makes each filter err differently."""

    words: Column
    bits: int
    hashes: int
    seed: int

    @staticmethod
    def places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        first = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits))
        step = F.pmod(F.xxhash64(key, F.lit(-1 - seed)), F.lit(bits))
        return [F.pmod(first + step * F.lit(i), F.lit(bits)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, number: int, share_passed: float, seed: int) -> BloomFilter:
        """A filter over ``number`` rows of ``key`` that lets through about a given share of others."""
        hashes = min(MOST_HASHES, max(1, math.ceil(-math.log2(share_passed))))
        bits = 64 * math.ceil(max(1, number) * hashes / math.log(2) / 64)
        places = keys.select(F.explode(F.array(*cls.places(F.col("key"), bits, hashes, seed))).alias("place"))
        one = F.expr("shiftleft(1L, cast(place % 64 as int))")
        words = places.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(one).alias("ones"))
        found = {r.word: r.ones for r in words.collect()}
        text = ",".join(str(found.get(i, 0)) for i in range(bits // 64))
        return cls(F.split(F.lit(text), ",").cast("array<long>"), bits, hashes, seed)

    def holds(self, key: Column) -> Column:
        found = F.lit(True)
        for place in self.places(key, self.bits, self.hashes, self.seed):
            word = F.get(self.words, (place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership in a list, for all keys of the universe it was built over."""

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_size: int):
        """``listed`` and ``universe`` have one column ``key``; the size may be an upper bound."""
        self.levels: list[BloomFilter] = []
        inside = materialise(listed.where("key is not null").distinct(), "url_filter")
        # as many keys pass the first filter by chance as are listed; half of the rest pass each later one
        number = inside.count()
        share = min(0.5, number / max(1, universe_size))
        outside = universe
        while number:
            level = BloomFilter.of(inside, number, share, len(self.levels))
            passed = outside.where(level.holds(F.col("key"))).distinct()
            if not self.levels:
                passed = passed.join(inside, "key", "left_anti")
            self.levels.append(level)
            inside, outside = materialise(passed, "url_filter"), inside
            number, share = inside.count(), 0.5

    def lists(self, key: Column) -> Column:
        listed = F.lit(len(self.levels) % 2 == 1)
        for at, level in reversed(list(enumerate(self.levels))):
            listed = F.when(level.holds(key), listed).otherwise(F.lit(at % 2 == 1))
        return listed


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every rule of the given shapes that would fit a url, once for each verdict."""
    shape = F.array(*(F.struct(F.lit(-a).alias("labels"), F.lit(b).alias("letters")) for a, b in shapes))
    fitting = F.filter(shape, lambda s: F.length(path) >= s["letters"])
    rules = F.array_distinct(F.transform(
        fitting, lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), s["labels"]), F.left(path, s["letters"]))
    ))
    return F.flatten(F.transform(rules, lambda rule: F.array(*(
        F.struct(F.length(rule).alias("length"), F.lit(verdict).alias("verdict"), rule.alias("rule"))
        for verdict in ("allow", "block")
    ))))


def _listed_by(cascade: FilterCascade, part: int, parts: int) -> Callable[[Column], Column]:
    """Whether a possible rule belongs to a part of the list and is in it."""

    def listed(rule: Column) -> Column:
        key = F.concat(rule["verdict"], F.lit(" "), rule["rule"])
        return (F.pmod(F.xxhash64(key), F.lit(parts)) == part) & cascade.lists(key)

    return listed


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages, by ``rules`` (``rule``, ``verdict``).

    Rules are written as host and path start, like ``example.org/en/``. Columns of the added
    names are replaced.
    """
    rules = rules.where("rule is not null")
    host = F.substring_index("rule", "/", 1)
    shapes = rules.select(F.size(F.split(host, r"\.")), F.length("rule") - F.length(host)).distinct().collect()
    host, path = host_and_path(url)
    found = "length int, verdict string, rule string"
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"), F.lit(None).cast(f"struct<{found}>").alias("longest"))
    keys = _keys(F.col("host"), F.col("path"), sorted(tuple(s) for s in shapes)) if shapes else None
    key = F.concat("verdict", F.lit(" "), "rule")
    parts = math.ceil(rules.count() / CASCADE_KEYS)
    for part in range(parts):
        own = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        universe = judged.select(F.inline(keys)).select(key.alias("key")).where(own)
        cascade = FilterCascade(rules.select(key.alias("key")).where(own), universe, 2 * len(shapes) * pages.count())
        judged = judged.withColumn("longest", F.greatest("longest", F.array_max(F.filter(keys, _listed_by(cascade, part, parts)))))
        if parts > 1:  # so that one plan never holds the filters of several parts
            judged = materialise(judged, "judged_urls")
    return judged.select(
        *(F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        "host", "path", F.col("longest.rule").alias("rule"), F.coalesce("longest.verdict", F.lit("allow")).alias("verdict"),
    )
