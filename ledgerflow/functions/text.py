"""Lower-casing and single-space splitting of text lines, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def split_spaces(col: Column | str) -> Column:
    """Split on U+0020 only: leading and inner empty tokens stay, trailing ones go.

    An empty string gives one empty token; a string of only spaces gives none;
    null gives null (no tokens once exploded).
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def tokens(col: Column | str) -> Column:
    """Array of lower-cased tokens of a line. Spark's lower maps a word-final capital sigma to the final form."""
    return split_spaces(F.lower(col))
