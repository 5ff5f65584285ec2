"""Column expressions for run results and the ``total`` and ``failures`` counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from yieldlens.functions.numeric import percentage, round_half_even
from yieldlens.schema import FAIL, PASS


def is_failure() -> Column:
    """Return whether a cleaned record is a failed run."""
    return col("result") == FAIL


def failure_fraction() -> Column:
    """Return ``failures / total``, or null if there are no runs."""
    return try_divide("failures", "total")


def failure_pct() -> Column:
    """Return ``failures`` as an unrounded percentage of ``total``, or null if there are no runs."""
    return percentage("failures", "total")


def failure_rate_pct() -> Column:
    """Return the failure percentage rounded to two decimals for reporting."""
    return round_half_even(failure_pct(), 2)


def first_result() -> Column:
    """Aggregate: return the result of a group's earliest run. On timestamp ties, a failure precedes its retest."""
    return when(F.min(when(is_failure(), col("ts"))) == F.min("ts"), FAIL).otherwise(
        PASS
    )


def last_result(ts_col: str = "ts", result_col: str = "result") -> Column:
    """Aggregate: return the result of a group's latest run. On timestamp ties, a failure precedes its retest."""
    return when(
        F.max(when(col(result_col) == PASS, col(ts_col))) == F.max(ts_col), PASS
    ).otherwise(FAIL)
