"""One ready-to-run function per operator, over a folder of tables.

Each takes a SparkSession and the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, applies an operator to the whole
table with its production settings and returns the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.llm import chunks, decontamination, licenses, lines, packing, secrets, simhash, topk, toxicity, urls, warc, whitening
from sensorfuse.llm.tables import read
from sensorfuse.session import work_dir

# Hosts with the start of a path, and what becomes of the pages below them.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
NEIGHBOURS = 20
VECTOR_SCALE = 64
COMPONENTS, COMPONENT_SCALE = 4, 256


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability per content category, and whether it is rejected as toxic."""
    docs = read(spark, root, "documents")
    return toxicity.classify(docs, read(spark, root, "labels")).select("row.doc_id", "p_quality", "p_toxic", "toxic")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host and path, the rule that fits best, and whether the page is allowed."""
    rules = F.inline(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES.items())))
    pages = read(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, spark.range(1).select(rules)).drop("url")


def secret_findings(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Each document's secrets: counts of the general kinds, a digest of their places, and all places.

    ``ledger`` is the path of the scans done so far, which this run extends. Without one, all texts are scanned.
    """
    found = secrets.find_secrets(read(spark, root, "documents"), "doc_id", ledger or work_dir(spark, "secret_ledger"))
    general = [r.kind for r in secrets.GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in general]
    base = listed(F.filter("spans", lambda s: s["kind"].isin(general)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, those inside benchmark passages, and the items they come from."""
    found = decontamination.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that many documents of their source share."""
    return lines.drop_boilerplate(read(spark, root, "documents"), "source")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id in its group of near copies."""
    return simhash.near_duplicate_groups(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(read(spark, root, "documents"), with_ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector, by exact inner product."""
    vectors = read(spark, root, "embeddings")
    return topk.exact_top_k(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS, VECTOR_SCALE)


def repeat_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages that other documents held before, and where those were."""
    return chunks.remove_repeats(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page's record after a round trip through WARC archives."""
    archives = work_dir(spark, "warc")
    warc.write_archives(read(spark, root, "pages"), archives)
    return warc.read_pages(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's licence phrases, and the licences whose notices it holds."""
    found = licenses.scan_licenses(read(spark, root, "documents"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "passages.label")).alias("labels"),
        F.coalesce(F.array_max("passages.share"), F.lit(0.0)).alias("score"), "passages",
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's coordinates on the directions of largest variance, one row per direction.

    ``deviation`` is null where it does not fit a long.
    """
    found = whitening.whiten(read(spark, root, "embeddings"), COMPONENTS, COMPONENT_SCALE)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", found["explained"].alias("share"))).alias("at", "of"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("of.whitened").alias("whitened"), F.col("of.share").alias("explained"), "identity_error",
    )
