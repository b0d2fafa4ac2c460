"""Key and text normalisation expressions.

All of them are built from Spark SQL functions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, newlines and the
# Unicode space separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Accented Latin letters and the base letter each one folds to, in the same order.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"

ID_WIDTH = 11


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def lower_trim(col: Column | str) -> Column:
    return F.lower(strip_ws(col))


def upper_trim(col: Column | str) -> Column:
    return F.upper(strip_ws(col))


def collapse_ws(col: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return strip_ws(F.regexp_replace(_c(col), r"[\s\p{Z}]+", " "))


def pad_id(col: Column | str, width: int = ID_WIDTH) -> Column:
    """Customer key: trimmed and left-padded with zeros; longer ids are kept whole."""
    s = strip_ws(col)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def fold_accents(col: Column | str) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(_c(col), ACCENTED, UNACCENTED)


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
