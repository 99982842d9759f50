"""Numeric column expressions with the exact semantics the features need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals so that a sum does not depend on the order rows
# arrive in; six places keep parts of a cent, and 38 digits leave room for any total.
AMOUNT_TYPE = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def amount(c: str | Column) -> Column:
    """A finite amount as a six-place decimal; NaN and infinities become null."""
    x = _col(c)
    return F.when(is_finite(x), x.cast(AMOUNT_TYPE))


def exact_sum(c: str | Column) -> Column:
    """Sum of amounts with at most six decimals, exact, rounded to a double once.

    NaN anywhere makes the sum NaN; an infinity makes it that infinity (or NaN when
    both signs occur), as a floating-point sum would.  Nulls are skipped.
    """
    x = _col(c)
    decimal_total = F.sum(amount(x)).cast("double")
    non_finite = F.sum(F.when(~is_finite(x), x))
    return F.when(non_finite.isNotNull(), non_finite + F.coalesce(decimal_total, F.lit(0.0))).otherwise(
        decimal_total
    )


def truncated_mean(c: str | Column) -> Column:
    """Mean cut toward zero to a whole number (-1.5 gives -1, 2.9 gives 2); null when empty."""
    return F.avg(_col(c)).cast("long")


def distinct_count_with_null(c: str | Column) -> Column:
    """Exact number of distinct values, null counting as one value of its own.

    A set per group keeps the aggregate partial (merged map-side) without the
    row expansion that several ``count(DISTINCT ...)`` in one aggregate cause.
    """
    x = _col(c)
    return (F.size(F.collect_set(x)) + F.max(x.isNull().cast("int"))).cast("long")


def relative_change(x: str | Column, prev: str | Column) -> Column:
    """``(x - prev) / prev`` in floating point.

    A zero ``prev`` gives +infinity for positive ``x``, -infinity for negative ``x``
    and NaN for zero; a negative ``prev`` is used as it is; null in, null out.
    """
    xv, pv = _col(x).cast("double"), _col(prev).cast("double")
    return F.when(pv == 0, xv * F.lit(float("inf"))).otherwise((xv - pv) / pv)


def finite_or(c: str | Column, pos: float = 1e30, neg: float = -1e30, nan: float = 0.0) -> Column:
    """Replace +infinity, -infinity and NaN by finite stand-ins; null stays null."""
    x = _col(c).cast("double")
    return (
        F.when(F.isnan(x), F.lit(nan))
        .when(x == F.lit(float("inf")), F.lit(pos))
        .when(x == F.lit(float("-inf")), F.lit(neg))
        .otherwise(x)
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


# Reference SQL (DuckDB) templates matching the expressions above; {c} is a column.
EXACT_SUM_SQL = (
    "CASE WHEN count(*) FILTER (WHERE NOT isfinite({c})) > 0 THEN sum({c}) "
    "ELSE CAST(sum(CASE WHEN isfinite({c}) THEN CAST({c} AS DECIMAL(28,6)) END) AS DOUBLE) END"
)
TRUNCATED_MEAN_SQL = "CAST(trunc(avg({c})) AS BIGINT)"
DISTINCT_WITH_NULL_SQL = "CAST(count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) AS BIGINT)"
RELATIVE_CHANGE_SQL = (
    "CASE WHEN CAST({p} AS DOUBLE) = 0 THEN CAST({x} AS DOUBLE) * CAST('inf' AS DOUBLE) "
    "ELSE (CAST({x} AS DOUBLE) - CAST({p} AS DOUBLE)) / CAST({p} AS DOUBLE) END"
)
