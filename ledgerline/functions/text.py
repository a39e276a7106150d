"""Text cleaning with Unicode-aware whitespace (tabs, U+3000 and friends)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace. (?U) makes \s follow the Unicode
# White_Space property; \z anchors at the very end (Java's $ also matches
# before a final newline).
EDGE_SPACE = r"(?U)^\s+|\s+\z"


def utrim(c: Column) -> Column:
    """Strip Unicode whitespace from both ends; NULL stays NULL."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping; NULL for NULL."""
    return utrim(c) == F.lit("")


def blank_to_null(c: Column) -> Column:
    """Stripped text, or NULL when it is empty or NULL."""
    t = utrim(c)
    return F.when(t != F.lit(""), t)
