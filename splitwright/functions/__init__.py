"""Column-level helpers shared by the operators."""

from splitwright.functions.parsing import DECIMAL_TEXT_PATTERN, nan_to_null, parse_decimal
from splitwright.functions.percent import percent
from splitwright.functions.hashing import seeded_digest

__all__ = ["DECIMAL_TEXT_PATTERN", "nan_to_null", "parse_decimal", "percent", "seeded_digest"]
