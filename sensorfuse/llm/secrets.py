"""Find secrets in all versions of all texts, scanning each distinct text once.

Texts are addressed by their content: the SHA-256 digest of a text is its blob id. A
ledger, a Parquet table that grows, holds the findings of every pair of blob and rule
version scanned so far. A run scans only pairs the ledger lacks: new texts by all rules,
known texts by new or changed rules. Findings are then joined back to every path that
holds the blob.

A rule reports its matches from left to right without overlap, as character positions
with exclusive ends. Matches whose decisive group is too short are dropped.

Null and empty texts are one blob without findings. Repeated rows each get their
findings. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.session import path_exists

LEDGER_SCHEMA = "blob_id string, version string, kind string, start long, end long"


@dataclass(frozen=True)
class Rule:
    """A pattern, and how many characters its ``group`` needs for a match to count."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes with anything that changes the rule's findings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


# Credentials by the form in which texts state them.
GENERAL_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Credentials whose own form tells what they open.
TYPED_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}", 0, 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 27),
)
RULES = GENERAL_RULES + TYPED_RULES


def blob_id(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _unseen(blobs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``seen``, the rule versions a blob was scanned by, and drop blobs that need no scan."""
    if ledger is None:
        return blobs.withColumn("seen", F.expr("cast(array() as array<string>)"))
    current = ledger.where(F.col("version").isin([r.version for r in rules]))
    seen = current.groupBy("blob_id").agg(F.collect_set("version").alias("seen"))
    known = blobs.join(seen, "blob_id", "left").withColumn("seen", F.coalesce("seen", F.array()))
    return known.where(F.size("seen") < len(rules))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (``blob_id``, ``text``, ``seen``) and the rules not yet seen.

    A pair without findings has one row with null positions.
    """
    matches = {f"found_{i}": F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)) for i, r in enumerate(rules)}
    fresh = [~F.array_contains("seen", r.version) for r in rules]
    found = blobs.withColumns({c: F.when(new, m) for (c, m), new in zip(matches.items(), fresh, strict=True)})
    # the text between matches gives their places
    scans = [
        F.when(new, F.struct(
            F.lit(r.version).alias("version"), F.lit(r.kind).alias("kind"),
            F.when(F.size(c) > 0, F.arrays_zip(
                F.transform(F.split("text", r.pattern, -1), F.length).alias("before"), F.col(c).alias("match"),
            )).alias("parts"),
        ))
        for c, r, new in zip(matches, rules, fresh, strict=True)
    ]
    pairs = found.select("blob_id", F.explode(F.array_compact(F.array(*scans))).alias("scan"))
    parts = pairs.select("blob_id", "scan.version", "scan.kind", F.posexplode_outer("scan.parts").alias("place", "part"))
    parts = parts.select("blob_id", "version", "kind", "place", F.col("part.before").alias("before"), F.col("part.match").alias("match"))
    parts = parts.where("match is not null or place is null")
    so_far = Window.partitionBy("blob_id", "version").orderBy("place")
    end = F.sum(F.col("before") + F.length("match")).over(so_far)
    placed = parts.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    decisive = reduce(
        lambda other, r: F.when(F.col("kind") == r.kind, F.length(F.regexp_extract("match", r.pattern, r.group)) >= r.least).otherwise(other),
        rules, F.lit(False),
    )
    holds = placed.withColumn("counts", decisive)
    # a dropped match leaves the pair's row, so that the pair counts as scanned
    return holds.select(
        "blob_id", "version", "kind", *(F.when(F.col("counts"), F.col(c)).alias(c) for c in ("start", "end"))
    ).distinct()


def update_ledger(texts: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks of ``texts`` (``text``), append it, and return the whole ledger."""
    spark = texts.sparkSession
    reader = spark.read.schema(LEDGER_SCHEMA)
    ledger = reader.parquet(ledger_path) if path_exists(spark, ledger_path) else None
    versions = texts.select(blob_id("text").alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = versions.groupBy("blob_id").agg(F.first("text").alias("text"))
    scan_blobs(_unseen(blobs, ledger, rules), rules).write.mode("append").parquet(ledger_path)
    return reader.parquet(ledger_path)


def find_secrets(texts: DataFrame, key: str, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end), in order of start and then of the rules, of every row."""
    ledger = update_ledger(texts, ledger_path, rules)
    current = ledger.where(F.col("version").isin([r.version for r in rules]) & F.col("start").isNotNull())
    order = F.array_position(F.lit([r.kind for r in rules]), F.col("kind"))
    span = F.struct("start", order.alias("rank"), "kind", "end")
    findings = current.groupBy("blob_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    paths = texts.select(key, blob_id("text").alias("blob_id"))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.expr("cast(array() as array<struct<kind: string, start: bigint, end: bigint>>)")
    return paths.join(findings, "blob_id", "left").select(key, F.coalesce(spans, none).alias("spans"))
