"""Exact numeric helpers for numeric(10,4) samples.

Averages are kept exact: values are summed as integer ten-thousandths and the
mean is rounded once, halves away from zero, with integer arithmetic.  That keeps
results independent of partitioning and of group size, even for very hot groups.

The per-sample helpers return SQL expression text as well as Columns: the raw
layout has sixty sample columns, and building sixty expression trees one Python
call at a time costs far more than parsing one expression string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticktier.schema import SAMPLE_TYPE

# Smallest magnitude that rounds (to 4 decimals, halves away from zero) beyond 999999.9999.
OVERFLOW_AT = "999999.99995D"
# Within this distance of a half-way tie, x * 10000 in floating point may round the
# wrong way, so those values take the exact decimal conversion instead.
TIE_BAND = "1.0E-4D"


def _q(name: str) -> str:
    return f"`{name}`"


def out_of_range_sql(name: str) -> str:
    """SQL: a present sample that numeric(10,4) cannot hold (NaN, +-inf, too large)."""
    c = _q(name)
    return f"({c} IS NOT NULL AND (isnan({c}) OR abs({c}) >= {OVERFLOW_AT}))"


def to_sample_sql(name: str) -> str:
    """SQL: round a double to numeric(10,4), halves away from zero; NULL if it cannot be stored.

    The value is rounded as its shortest decimal text, exactly like a cast to
    decimal.  Values far from a half-way tie are rounded with floating-point
    arithmetic (both roundings agree there); near-ties use the decimal cast.
    """
    c = _q(name)
    s = f"({c} * 10000.0D)"
    nearest = f"(CASE WHEN {s} >= 0 THEN floor({s} + 0.5D) ELSE -floor(0.5D - {s}) END)"
    return (
        f"CASE WHEN {out_of_range_sql(name)} THEN CAST(NULL AS DECIMAL(10,4)) "
        f"WHEN abs({s} - floor({s}) - 0.5D) > {TIE_BAND} "
        f"THEN CAST(CAST({nearest} AS DECIMAL(18,0)) * 0.0001BD AS DECIMAL(10,4)) "
        f"ELSE try_cast({c} AS DECIMAL(10,4)) END"
    )


def to_stored_double_sql(name: str) -> str:
    """SQL: the double of :func:`to_sample_sql`, for a value that is known to be storable or NULL."""
    c = _q(name)
    s = f"({c} * 10000.0D)"
    nearest = f"(CASE WHEN {s} >= 0 THEN floor({s} + 0.5D) ELSE -floor(0.5D - {s}) END)"
    return (
        f"CASE WHEN abs({s} - floor({s}) - 0.5D) > {TIE_BAND} THEN {nearest} / 10000.0D "
        f"ELSE CAST(try_cast({c} AS DECIMAL(10,4)) AS DOUBLE) END"
    )


def units_sql(name: str) -> str:
    """SQL: a numeric(10,4) value as a whole number of ten-thousandths (bigint)."""
    return f"CAST({_q(name)} * 10000 AS BIGINT)"


def to_sample(name: str) -> Column:
    """Column form of :func:`to_sample_sql`."""
    return F.expr(to_sample_sql(name))


def out_of_range(name: str) -> Column:
    """Column form of :func:`out_of_range_sql`."""
    return F.expr(out_of_range_sql(name))


def units(name: str) -> Column:
    """Column form of :func:`units_sql`."""
    return F.expr(units_sql(name))


def rounded_mean_sql(s: str, n: str) -> str:
    """SQL: mean of ``n`` values summed as ten-thousandths, rounded half away from zero, as numeric(10,4).

    ``s`` and ``n`` are bigint columns or expressions; a zero count gives NULL.
    """
    q = f"((2 * abs({s}) + {n}) div (2 * {n}))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DECIMAL(18,0))"
        f" * 0.0001BD AS DECIMAL(10,4)) END"
    )


def rounded_mean(total_units: str, count: str) -> Column:
    """Column form of :func:`rounded_mean_sql`, for column names."""
    return F.expr(rounded_mean_sql(_q(total_units), _q(count))).cast(SAMPLE_TYPE)
