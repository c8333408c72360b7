"""Features as numbers that a model can use, by what the training rows alone show."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.operators.prepare import exact_medians


def number_features(df: DataFrame, fit_on: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: an array with one number, never null, for each of ``columns``.

    Numbers are filled with the median of ``fit_on`` and scaled so that its smallest value becomes 0
    and its largest 1; values beyond are not clipped, and a column with fewer than two different
    values there is 0 throughout.  Text becomes the share of rows of ``fit_on`` with exactly that text.

    The shares are joined, since a text column may have any number of values; Spark broadcasts
    those that are small.
    """
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    numbers = [c for c in columns if c not in text]
    median = exact_medians(fit_on, numbers).first()
    ends = fit_on.agg(F.count(F.lit(1)).alias("rows"), *[f(F.col(c).cast("double")).alias(f"{side}{i}") for i, c in enumerate(numbers) for side, f in (("low", F.min), ("high", F.max))]).first()
    made = {}
    for i, c in enumerate(numbers):
        low, high = ends[f"low{i}"], ends[f"high{i}"]
        x = F.coalesce(F.col(c).cast("double"), F.lit(median[c]))
        made[c] = F.lit(0.0) if low is None or low == high else (x - low) / (high - low)
    for i, c in enumerate(text):
        shares = fit_on.where(F.col(c).isNotNull()).groupBy(F.col(c).alias(f"_text{i}")).agg((F.count(F.lit(1)) / F.lit(ends["rows"])).alias(f"_share{i}"))
        df = df.join(shares, F.col(c) == F.col(f"_text{i}"), "left")
        made[c] = F.coalesce(f"_share{i}", F.lit(0.0))
    return df.withColumn(out, F.array(*[made[c] for c in columns])).drop(*[f"_{x}{i}" for i in range(len(text)) for x in ("text", "share")])
