"""The values at given ranks of a column, found without sorting or moving its rows.

Each pass over the data is one aggregate that every task completes on its own first.  A
quantile sketch of fixed size brackets each wanted rank between two values; the next pass
looks only at what lies strictly between them, a few thousandths of the rows, and so on
until at most ``GATHER`` values are left, which are sorted.  Memory depends on neither the
number of rows nor how their values are spread, and values that repeat, however often, never
count as more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that are sorted in the end, for each wanted rank.
GATHER = 10_000
#: Steps of the sketch, whose rank error is at most a fifth of one.
GRID = 1_000


@dataclass
class Target:
    """The value at ``rank`` (from 0) of a column; ``before`` values are less, once it is found."""

    column: str
    rank: int
    low: object = None
    high: object = None
    bound: float = float("inf")
    value: object = None
    before: int | None = None

    def bracket(self, rank: int, n: int, grid: list) -> None:
        """Narrow to the steps of a sketch of ``n`` values around the ``rank``-th."""
        at = rank * GRID / n
        below, above = max(0, int(at) - 1), min(GRID, int(at) + 3)
        self.low, self.high, self.bound = grid[below], grid[above], n * (above - below + 1) / GRID + 1

    def found(self, value: object, before: int) -> None:
        self.value, self.before = value, before


def values_at_ranks(df: DataFrame, columns: Mapping[str, Column], ranks: Callable[[Mapping[str, int]], Sequence[tuple[str, int]]],
                    gather: int = GATHER) -> tuple[dict[str, int], list[Target]]:
    """Number of non-null values of each column, and the values at the ranks that ``ranks`` asks for, given those.

    ``columns`` are numbers; nulls take no part.  A rank past the end is never found: its value stays None.
    """
    steps = [k / GRID for k in range(GRID + 1)]
    sketch = lambda c: F.percentile_approx(c, steps, 5 * GRID)
    names = list(columns)
    first = df.agg(*[x for i, c in enumerate(names) for x in (F.count(columns[c]).alias(f"n{i}"), sketch(columns[c]).alias(f"grid{i}"))]).first()
    counts = {c: first[f"n{i}"] for i, c in enumerate(names)}
    targets = [Target(c, r) for c, r in ranks(counts)]
    left = [t for t in targets if 0 <= t.rank < counts[t.column]]
    for t in left:
        t.bracket(t.rank, counts[t.column], first[f"grid{names.index(t.column)}"])
    while left:
        wanted = []
        for i, t in enumerate(left):
            c = columns[t.column]
            between = F.when((c > F.lit(t.low)) & (c < F.lit(t.high)), c)
            rest = F.array_sort(F.collect_list(between)) if t.bound <= gather else sketch(between)
            wanted += [F.count_if(c < F.lit(t.low)).alias(f"below{i}"), F.count_if(c == F.lit(t.low)).alias(f"at{i}"), F.count(between).alias(f"n{i}"), rest.alias(f"rest{i}")]
        row, still = df.agg(*wanted).first(), []
        for i, t in enumerate(left):
            below, n, rest = row[f"below{i}"], row[f"n{i}"], row[f"rest{i}"]
            k = t.rank - below - row[f"at{i}"]
            if k < 0:
                t.found(t.low, below)
            elif k >= n:
                t.found(t.high, t.rank - k + n)
            elif t.bound <= gather:
                t.found(rest[k], t.rank - k + rest.index(rest[k]))
            else:
                t.bracket(k, n, rest)
                still.append(t)
        left = still
    return counts, targets
