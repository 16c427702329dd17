"""The two ways the registry's text deprecation flags are read.

The strict reading is a boolean cast: concept flags of concepts the dictionary already holds are
read this way.  The lenient reading treats only the exact text ``'1'`` as true; entry flags and the
flags of new concepts are read this way.  The two disagree on spellings such as ``'true'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings accepted as true / false by the strict reading, after trimming and lower-casing.
FLAG_TRUE = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FLAG_FALSE = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def _normal(c: Column) -> Column:
    return F.lower(F.trim(c))


def strict_flag_valid(c: Column) -> Column:
    """True when the text is null or one of the strict spellings."""
    n = _normal(c)
    return c.isNull() | n.isin(*FLAG_TRUE) | n.isin(*FLAG_FALSE)


def strict_flag(c: Column) -> Column:
    """Strict boolean reading: null stays null, anything that is not a known spelling is null too.

    Callers validate first (``strict_flag_valid``); invalid spellings are quarantined at load time.
    """
    n = _normal(c)
    return F.when(n.isin(*FLAG_TRUE), F.lit(True)).when(n.isin(*FLAG_FALSE), F.lit(False))


def flag_reading(c: Column) -> Column:
    """'true', 'false', 'null' or 'invalid': how the strict reading sees a raw value."""
    n = _normal(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(n.isin(*FLAG_TRUE), F.lit("true"))
        .when(n.isin(*FLAG_FALSE), F.lit("false"))
        .otherwise(F.lit("invalid"))
    )


def lenient_flag(c: Column) -> Column:
    """Lenient reading: exactly ``'1'`` is true; everything else, null included, is false."""
    return F.coalesce(c == F.lit("1"), F.lit(False))
