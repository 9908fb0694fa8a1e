"""Parsing of separator-joined id lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, tabs and no-break spaces included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, _EDGE_SPACE, "")


def id_set(c: Column | str, sep: str = ";") -> Column:
    """Split a list of ids into a sorted array without blanks or repeats.

    NULL or blank input gives an empty array; case and inner text are kept.
    """
    x = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.coalesce(x, F.lit("")), re.escape(sep))
    cleaned = F.transform(pieces, lambda p: strip_unicode(p))
    kept = F.filter(cleaned, lambda p: F.length(p) > 0)
    return F.array_sort(F.array_distinct(kept))
