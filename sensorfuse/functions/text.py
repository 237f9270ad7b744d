"""Text expressions: folder sites, status normalisation and stored image paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorfuse.functions.timefn import BLANKS

GOOD_STATUS = "ok"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove all surrounding white space, tabs and carriage returns included."""
    return F.btrim(_c(col), F.lit(BLANKS))


def folder_site(path: Column | str) -> Column:
    """The site a file belongs to: the path text before the first '/'."""
    return F.substring_index(_c(path), "/", 1)


def normalise_status(col: Column | str) -> Column:
    """Status trimmed and case-folded; null stays null."""
    return F.lower(strip_ws(col))


def is_good_status(col: Column | str) -> Column:
    """True only for a status that reads 'ok' once trimmed and case-folded; null is not good."""
    return F.coalesce(normalise_status(col) == F.lit(GOOD_STATUS), F.lit(False))


def is_blank(col: Column | str) -> Column:
    return _c(col).isNull() | (strip_ws(col) == "")


def resolve_path(root: str, relative: Column | str) -> Column:
    """Resolve a stored image path against ``root``.

    Surrounding white space goes; null or empty gives null; an absolute path is kept
    as is. A relative path loses its '.' segments and empty segments (so './' prefixes
    and doubled slashes collapse) while '..' stays, and is joined as root/path. The
    root itself is never normalised.
    """
    p = strip_ws(relative)
    parts = F.filter(F.split(p, "/"), lambda s: (s != ".") & (s != ""))
    rel = F.array_join(parts, "/")
    joined = F.when(rel == "", F.lit(root)).otherwise(F.concat(F.lit(root + "/"), rel))
    return F.when(p.isNull() | (p == ""), F.lit(None).cast("string")).when(p.startswith("/"), p).otherwise(joined)


def log_site(path: Column | str) -> Column:
    return folder_site(path)
