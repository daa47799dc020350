"""Text cleaning expressions.

All run inside the JVM (whole-stage codegen), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is Java's Character.isWhitespace: space, tab, line feed, vertical
# tab, form feed, carriage return, U+001C-U+001F and the Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
# Spark's own trim() strips only U+0020, so the set is matched by regex.
_OUTER_WHITESPACE = r"^\p{javaWhitespace}+|\p{javaWhitespace}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner characters stay, NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def unicode_lower(c: Column | str) -> Column:
    """Locale-independent Unicode full lower-casing.

    Spark's ``lower`` maps 'İ' to 'i' + U+0307 and a word-final capital sigma
    to 'ς', as the full Unicode mapping requires.
    """
    return F.lower(_col(c))


def clean_text(c: Column | str) -> Column:
    """Trim white space, then lower-case: the silver layer's name and email cleaning."""
    return unicode_lower(strip_whitespace(c))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points, spaces included; NULL for NULL."""
    return F.length(_col(c))
