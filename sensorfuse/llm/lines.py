"""Drop boilerplate lines: those on more than one in a hundred of their site's pages.

Per site, the number of pages that hold a line is divided by the site's number of
pages. Lines above the ratio go from all pages of the site; the rest of each page
stays, in order. Lines are compared without surrounding blanks, by 64-bit hash: a
site has at most (lines per page / ratio) boilerplate lines, so a chance match with one
of them stays out of reach at any corpus size.

Pages without a site count as one site, as do pages with an empty one. Blank lines are
never boilerplate. A line repeated on one page counts once. A page of nothing but
boilerplate stays with an empty text, a null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.tables import materialise

# Menus and notices of one section of a site are on a few percent of its pages only.
MAX_RATIO = 0.01
# On a site of few pages a share says little: a line needs this many pages as well.
MIN_PAGES = 5


def _hashes(text: Column) -> Column:
    """A hash for each line of ``text``, null for blank lines."""
    line = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r")))
    return F.transform(line, lambda x: F.when(x != "", F.xxhash64(x)))


def boilerplate_lines(pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``lines``: the hashes of each site's boilerplate lines."""
    own = pages.select(F.coalesce(site, F.lit("")).alias("site"), F.col(text).alias("text"))
    totals = own.groupBy("site").agg(F.count("*").alias("pages"))
    lines = own.select("site", F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line"))
    counts = lines.where("line is not null").groupBy("site", "line").agg(F.count("*").alias("held"))
    common = counts.where(F.col("held") >= min_pages).join(totals, "site")
    common = common.where(F.col("held") > max_ratio * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages, with all their columns, whose ``text`` has lost its site's boilerplate lines."""
    common = materialise(boilerplate_lines(pages, site, text, max_ratio, min_pages), "boilerplate")
    common = common.select(F.struct("site", "lines").alias("common"))
    rows = pages.select(F.struct("*").alias("row"))
    joined = rows.join(common, F.coalesce(F.col("row")[site], F.lit("")) == F.col("common.site"), "left")
    original = F.col("row")[text]
    kept = F.filter(
        F.arrays_zip(F.split(original, "\n").alias("line"), _hashes(original).alias("hash")),
        lambda x: x["hash"].isNull() | ~F.array_contains(F.col("common.lines"), x["hash"]),
    )
    cleaned = F.when(F.col("common").isNull(), original).otherwise(F.array_join(kept["line"], "\n"))
    return joined.select(*(
        cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in pages.columns
    ))
