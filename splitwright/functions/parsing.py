"""Lenient text-to-number parsing.

Raw measures arrive as text with junk in them ('?', 'NaN', '98,6', '7-8', '10/10',
'unable', ...).  A value counts as a number only if, once surrounding white space is
removed, it is a decimal number in dot notation with an optional sign and exponent.
Everything else becomes null.  The test is a JVM-side regular expression, so it stays
inside whole-stage code generation; a plain ``try_cast`` is not enough because it
accepts 'NaN', 'Infinity' and locale oddities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in dot notation: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent; surrounding white space allowed.
DECIMAL_TEXT_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Double value of a text column, or null where the text is not a decimal number."""
    number = F.regexp_extract(_col(c), DECIMAL_TEXT_PATTERN, 1)
    return F.when(number != "", number.cast("double"))


def is_decimal_text(c: str | Column) -> Column:
    """True where the text parses under :func:`parse_decimal`, false otherwise (also for null)."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes null; other values, including null, are unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
