"""Column expressions for image keys, file names and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cell type codes 0-3 and their canonical names, in code order.
CELL_TYPE_NAMES = ["fibroblast", "inflammatory", "epithelial", "others"]

_EDGE_SPACE = r"^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def image_key(col: Column | str) -> Column:
    """Canonical image key: name without surrounding white space, extension lower-cased.

    ``" 51135.PNG"`` becomes ``"51135.png"``; the stem stays case-sensitive.
    """
    name = strip_space(col)
    ext = F.regexp_extract(name, r"(\.[^./]*)$", 1)
    return F.concat(F.left(name, F.length(name) - F.length(ext)), F.lower(ext))


def clean_name(col: Column | str) -> Column:
    """A class name compared loosely: trimmed and lower-cased."""
    return F.lower(strip_space(col))


def cell_type_name(code: Column | str) -> Column:
    """Canonical name of a cell type code; NULL for any unknown code."""
    names = F.array(*[F.lit(n) for n in CELL_TYPE_NAMES])
    code = _c(code)
    return F.when((code >= 0) & (code < len(CELL_TYPE_NAMES)),
                  F.try_element_at(names, (code + 1).cast("int")))


def basename(col: Column | str) -> Column:
    """File name of a path: the part after the last '/', or the whole path."""
    return F.substring_index(_c(col), "/", -1)


def join_path(folder: str, name: Column | str) -> Column:
    """Folder plus file name with exactly one '/' between them."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), _c(name))
