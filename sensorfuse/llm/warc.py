"""Write web pages as WARC archives, and read the records of WARC archives back.

Of pages with equal payloads, the one with the largest id is written as a response and
the others as revisits that refer to it. Both carry the payload's digest and, in their
HTTP headers, its length.

Archives are read once, in splits, and cut at every place that looks like the start of a
record. The segments are kept in the shared folder, so that later steps see the same ones
however Spark splits files by then. Such places also occur inside payloads. Each one is
therefore read as a candidate record,
whose ``Content-Length`` tells where its successor would start. From the start of a file,
pointer jumping follows those links: each round joins every candidate to the successor of
its successor, so the distance covered doubles, and a file of n records takes about log2(n)
rounds. Only candidates reached this way are records, and the text between them is theirs.

Null html is an empty payload. A null page id has an empty record id and comes back as
null. Repeated pages get a record each. An empty table gives an empty archive. Line breaks
in urls are dropped. Reading stops at the first damaged record of a file, as nothing tells
where the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise

MAGIC = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column | str) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # 20 bits are five hexadecimal digits and four of base 32
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(page_id: Column | str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def warc_records(pages: DataFrame) -> DataFrame:
    """``record``: the text of one WARC record for each row of pages (``page_id``, ``url``, ``html``)."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
    copies = materialise(copies.where("copies > 1").select("digest", "kept"), "warc_copies")
    pages = pages.join(copies, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False)))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"), F.lit(BLANK_LINE),
    )
    body = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    headers = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn("page_id")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.translate(F.coalesce("url", F.lit("")), "\r\n", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), _urn("kept"))),
        ("WARC-Profile", F.when(F.col("revisit"), SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    # concat_ws leaves out headers that are null
    lines = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in headers))
    return pages.select(F.concat(F.lit(MAGIC), lines, F.lit(BLANK_LINE), body).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages as uncompressed WARC files under ``path``."""
    # the text writer ends each row with what ends a WARC record
    warc_records(pages).write.option("lineSep", BLANK_LINE).text(path)


def _header(text: Column | str, name: str) -> Column:
    return F.regexp_extract(text, rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut after each ``MAGIC``: ``file``, ``block`` (start of the split), ``place`` and ``value``.

    Places ascend within a split.
    """
    segments = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    return materialise(segments, "warc_segments", "zstd")


def candidates(segments: DataFrame) -> DataFrame:
    """For each segment, where a record before it would start and where the next would follow.

    Adds ``start`` and ``next`` as offsets in the file, and drops the text. The text before
    the first ``MAGIC`` of a file has a negative start. A length too large for a file has no next.
    """
    head = F.substring_index("value", BLANK_LINE, 1)
    length = _header(head, "Content-Length").try_cast("long")
    sizes = segments.select(
        "file", "block", "place", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.when(length >= 0, F.try_add(len(MAGIC) + F.octet_length(head) + 2 * len(BLANK_LINE), length)).alias("record_size"),
    )
    # sizes add up within a split, and splits within a file
    in_block, in_file = Window.partitionBy("file", "block").orderBy("place"), Window.partitionBy("file").orderBy("block")
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("held"))
    blocks = blocks.select("file", "block", (F.sum("held").over(in_file) - F.col("held")).alias("before"))
    placed = sizes.withColumn("within", F.sum("size").over(in_block) - F.col("size")).join(blocks, ["file", "block"])
    start = F.col("before") + F.col("within") - len(MAGIC)
    return placed.select("file", "block", "place", start.alias("start"), F.try_add(start, F.col("record_size")).alias("next"))


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``start`` of the candidates reached from offset 0 of their file.

    ``links`` has ``file``, ``start`` and ``next``. After each round, jumps are twice as long
    and everything within their length from the start is reached.
    """
    jumps = links.select("file", "start", "next").where("next is not null")
    reached = links.where("start = 0").select("file", "start")
    while True:
        ahead = materialise(reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start")), "warc_chain")
        if ahead.isEmpty():
            return links.join(reached, ["file", "start"], "left_semi").select("file", "start")
        reached = reached.union(ahead)
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = materialise(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "warc_chain")


def _records(values: DataFrame) -> DataFrame:
    """``head`` and ``body`` of records given as the text (``value``) after their ``MAGIC``."""
    head = F.substring_index("value", BLANK_LINE, 1)
    values = values.select(head.alias("head"), F.col("value").cast("binary").alias("value"))
    body = F.substr("value", F.octet_length("head") + len(BLANK_LINE) + 1, _header("head", "Content-Length").cast("int"))
    return values.select("head", body.cast("string").alias("body"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: ``head`` has a record's headers, ``body`` what follows them."""
    segments = _segments(spark, path)
    links = materialise(candidates(segments), "warc_candidates")
    true = reachable(links).withColumn("true", F.lit(True))
    in_file = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("true"), F.struct("start", "next")), ignorenulls=True).over(in_file)
    known = links.join(true, ["file", "start"], "left").select("*", owner.alias("owner"), F.lead("start").over(in_file).alias("following"))
    # nearly every record is one segment; the others hold look-alikes of records
    alone = F.col("true") & (F.col("following").isNull() | (F.col("following") >= F.col("next")))
    others = known.where(~F.coalesce(alone, F.lit(False))).select(
        "file", "place", "start", F.when(F.col("start") < F.col("owner.next"), F.col("owner.start")).alias("record")
    )
    others = materialise(others, "warc_others")
    whole = segments.join(others, ["file", "place"], "left_anti").select("value")
    parts = segments.join(others.where("record is not null"), ["file", "place"])
    parts = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
    return _records(whole.union(parts.select(F.array_join("parts.value", MAGIC))))


def _page_id(header: str) -> Column:
    return F.regexp_extract(_header("head", header), r"^<urn:page:(.*)>$", 1).try_cast("long")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The page records of archives that ``write_archives`` made.

    ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id), ``payload`` (null for
    revisits), and the full payload's ``payload_bytes`` and ``payload_digest``.
    """
    http = F.substring_index("body", BLANK_LINE, 1)
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        _page_id("WARC-Record-ID").alias("page_id"),
        _header("head", "WARC-Target-URI").alias("url"),
        _header("head", "WARC-Type").alias("record_type"),
        _page_id("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_header("head", "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _header(http, "Content-Length").cast("long").alias("payload_bytes"),
        F.substr("body", F.length(http) + len(BLANK_LINE) + 1).alias("text"),
    ).withColumn("payload", F.when(~revisit, F.col("text"))).drop("text")
