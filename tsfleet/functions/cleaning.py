"""Cleaning expressions that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value passes through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become NULL; every other value passes through."""
    col = nan_to_null(c)
    return F.when(F.abs(col) != F.lit(float("inf")), col)


def null_if_in(c: Column | str, values) -> Column:
    """NULL where the value is one of ``values`` (zeros, logger sentinels)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(values)), F.lit(None).cast("double")).otherwise(col)


def presence_flag(c: Column | str) -> Column:
    """1.0 when the reading is above zero, else 0.0 (NULL gives 0.0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def safe_log(c: Column, offset: Column | float = 0.0) -> Column:
    """ln(x + offset), NULL where the argument is NULL or not positive."""
    arg = c + (offset if isinstance(offset, Column) else F.lit(float(offset)))
    return F.when(arg > 0, F.ln(arg))


def safe_sqrt(c: Column) -> Column:
    """sqrt(x), NULL where x is NULL or negative (never NaN)."""
    return F.when(c >= 0, F.sqrt(c))


def coalesce_with_source(cols) -> tuple[Column, Column]:
    """First non-NULL of ``cols`` in order, and the name of the column that supplied it."""
    value = F.coalesce(*[F.col(c) for c in cols])
    source = F.lit(None).cast("string")
    for c in reversed(cols):
        source = F.when(F.col(c).isNotNull(), F.lit(c)).otherwise(source)
    return value, source
