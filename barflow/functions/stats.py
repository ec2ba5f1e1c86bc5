"""Column expressions for least-squares statistics and rounding.

Spark has regression aggregates (``regr_*``) but no Student t distribution, so
the two-sided p-value of a zero-slope test is computed from the finite series
for integer degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4),
written as a higher-order ``aggregate`` so it stays a JVM-side expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def rint_round(col: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` places, the way ``rint(x*10^d)/10^d`` does."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value for zero slope given correlation ``r`` and ``n`` points.

    Follows the conventions of a standard linear-regression routine: null for
    fewer than two points; for exactly two, 0 unless the line is flat (then 1);
    1 whenever ``r`` is 0.
    """
    v = n - F.lit(2)
    s = F.least(F.abs(r), F.lit(1.0))
    q = F.greatest(F.lit(1.0) - s * s, F.lit(0.0))
    # even v: A = s * sum_{j=0}^{v/2-1} a_j q^j,  a_j = a_{j-1} (2j-1)/(2j)
    m_even = F.floor(v / 2).cast("int") - 1
    even_terms = F.when(m_even >= 1, F.sequence(F.lit(1), F.greatest(m_even, F.lit(1)))).otherwise(
        F.array().cast("array<int>"))
    even_sum = F.aggregate(
        even_terms,
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, j: F.struct(
            (acc["t"] * (2 * j - 1) / (2 * j) * q).alias("t"),
            (acc["s"] + acc["t"] * (2 * j - 1) / (2 * j) * q).alias("s")),
        lambda acc: acc["s"])
    a_even = s * even_sum
    # odd v: A = (2/pi) (asin(s) + s sqrt(q) sum_{j=0}^{(v-3)/2} b_j q^j),  b_j = b_{j-1} 2j/(2j+1)
    m_odd = F.floor((v - 3) / 2).cast("int")
    odd_terms = F.when(m_odd >= 1, F.sequence(F.lit(1), F.greatest(m_odd, F.lit(1)))).otherwise(
        F.array().cast("array<int>"))
    odd_sum = F.aggregate(
        odd_terms,
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, j: F.struct(
            (acc["t"] * (2 * j) / (2 * j + 1) * q).alias("t"),
            (acc["s"] + acc["t"] * (2 * j) / (2 * j + 1) * q).alias("s")),
        lambda acc: acc["s"])
    a_odd = F.lit(2.0 / math.pi) * (F.asin(s) + F.when(v >= 3, s * F.sqrt(q) * odd_sum).otherwise(F.lit(0.0)))
    a = F.when(v % 2 == 0, a_even).otherwise(a_odd)
    p = F.least(F.greatest(F.lit(1.0) - a, F.lit(0.0)), F.lit(1.0))
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(n == 2, F.when(s == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(s == 0, F.lit(1.0))
        .when(s >= 1.0, F.lit(0.0))
        .otherwise(p)
    )


def regression_columns(n: Column, mean_x: Column, mean_y: Column, sxx: Column,
                       syy: Column, sxy: Column) -> dict[str, Column]:
    """Slope, intercept, r, p-value and slope standard error from centred sums.

    ``r`` is 0 on a flat series (where a plain correlation would divide by
    zero); all are null with fewer than two points.
    """
    ok = n >= 2
    slope = F.try_divide(sxy, sxx)
    intercept = mean_y - slope * mean_x
    r_raw = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when(~ok, F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(F.coalesce(r_raw, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0)))
    stderr = F.when(n == 2, F.lit(0.0)).otherwise(
        F.sqrt(F.greatest(F.try_divide((F.lit(1.0) - r * r) * syy, sxx * (n - 2)), F.lit(0.0))))
    return {
        "slope": F.when(ok, slope),
        "intercept": F.when(ok, intercept),
        "r": r,
        "p_value": t_test_p_value(r, n),
        "stderr": F.when(ok, stderr),
    }


def line_sums(y: Column, x: Column, prefix: str = "", window=None) -> list[Column]:
    """Aggregate (or windowed) sums of a least-squares line, named ``{prefix}n`` etc.

    Rows where either value is null are skipped, so ``when(cond, y)`` fits a
    line through a subset of rows.
    """
    parts = {
        "n": F.regr_count(y, x),
        "mx": F.regr_avgx(y, x),
        "my": F.regr_avgy(y, x),
        "sxx": F.regr_sxx(y, x),
        "syy": F.regr_syy(y, x),
        "sxy": F.regr_sxy(y, x),
    }
    return [(v.over(window) if window is not None else v).alias(prefix + k) for k, v in parts.items()]


def line_stats(prefix: str = "") -> dict[str, Column]:
    """Slope, intercept, r, p-value and stderr from the sums of :func:`line_sums`."""
    n, mx, my, sxx, syy, sxy = (F.col(name) for name in line_sum_names(prefix))
    return regression_columns(n, mx, my, sxx, syy, sxy)


def line_sum_names(prefix: str = "") -> list[str]:
    return [prefix + k for k in ("n", "mx", "my", "sxx", "syy", "sxy")]
