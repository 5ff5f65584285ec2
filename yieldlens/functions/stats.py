"""Statistical functions that return null when undefined, instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    exp,
    java_method,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Apache Commons Math ships with Spark and supplies the special functions that Spark SQL lacks.
_BETA_CLASS = "org.apache.commons.math3.special.Beta"
_ERF_CLASS = "org.apache.commons.math3.special.Erf"

_NORMAL_APPROX_MIN_DOF = 10_000_000
_PERFECT_FIT_THRESHOLD = 1 - 1e-14
_MIN_P_VALUE = 1e-300


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: return whether at least two values differ. The variance of identical doubles can be nonzero."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: compute the sample standard deviation, or null if all values are equal."""
    return when(is_non_constant(value), stddev_samp(value))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson's r over rows where both values are non-null, or null if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), r)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided Student's t-test p-value for a correlation ``r`` over ``n`` rows.

    This is the regularized incomplete beta function evaluated at ``1 - r^2``. For very large samples, the
    relevant values of r are so small that the subtraction loses precision, so Wallace's normal
    approximation (1959) is used instead.
    """
    dof = (n - 2).cast("double")
    r_squared = r * r
    t_test_p = _call_java_method(
        _BETA_CLASS, "regularizedBeta", 1 - r_squared, dof / 2, lit(0.5)
    )
    normal_approx_p = _call_java_method(
        _ERF_CLASS, "erfc", sqrt((0.5 - dof) * log1p(-r_squared) / 2)
    )
    p = (
        when(r_squared > _PERFECT_FIT_THRESHOLD, 0.0)
        .when(r.isNotNull() & (dof >= _NORMAL_APPROX_MIN_DOF), normal_approx_p)
        .when(r.isNotNull() & (dof > 0), t_test_p)
    )
    return when(p < _MIN_P_VALUE, 0.0).otherwise(p)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def _call_java_method(java_class: str, method: str, *args: Column) -> Column:
    return java_method(lit(java_class), lit(method), *args).cast("double")
