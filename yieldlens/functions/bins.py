"""Binning of numeric columns into left-open, right-closed intervals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


class Bins:
    """Right-closed bins ``(lo, hi]`` defined by strictly ascending edges.

    Values are compared directly with the edges. Dividing by the bin width would introduce floating-point
    error and put 0.8 V in the bin above ``(0.7, 0.8]``.
    """

    def __init__(self, edges: Sequence[float]):
        self.ranges = list(pairwise(edges))
        if not self.ranges or not all(lo < hi for lo, hi in self.ranges):
            raise ValueError(
                f"bins need at least two strictly ascending edges, got {list(edges)}"
            )
        self.labels = [f"({lo}, {hi}]" for lo, hi in self.ranges]

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index, or null for null, NaN and out-of-range values."""
        return self._choose(value, range(len(self.ranges)))

    def label(self, value: Column) -> Column:
        """Return the bin label, e.g. ``(20, 30]``, or null for null, NaN and out-of-range values."""
        return self._choose(value, self.labels)

    def catalogue(self) -> Column:
        """Return all bins as an array of structs with ``bin_index``, ``bin_lo``, ``bin_hi`` and ``bin_label``."""
        struct_exprs = (
            f"named_struct('bin_index', {index}, 'bin_lo', double('{lo}'), 'bin_hi', double('{hi}'), "
            f"'bin_label', '{self.labels[index]}')"
            for index, (lo, hi) in enumerate(self.ranges)
        )
        return expr(f"array({', '.join(struct_exprs)})")

    def _choose(self, value: Column, bin_values: Sequence) -> Column:
        case_expr = when(value <= self.ranges[0][0], None)
        for (_, hi), bin_value in zip(self.ranges, bin_values):
            case_expr = case_expr.when(value <= hi, bin_value)
        return case_expr
