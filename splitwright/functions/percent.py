"""Exact percentages rounded half up to two places.

``100 * part / total`` rounded half up is ``floor((20000 * part + total) / (2 * total)) / 100``,
which is pure integer arithmetic, so the engine's floating rounding never matters.
A zero total gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str | Column, total: str | Column) -> Column:
    p = (F.col(part) if isinstance(part, str) else part).cast("decimal(38,0)")
    t = (F.col(total) if isinstance(total, str) else total).cast("decimal(38,0)")
    hundredths = F.floor((p * 20000 + t) / (t * 2))
    return F.when(t == 0, F.lit(0.0)).otherwise(hundredths.cast("double") / 100.0)
