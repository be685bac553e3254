"""Shares of a total: exact two-decimal percentages and unrounded doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from routestats.schemas import PERCENT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basis_points(part: Column | str, whole: Column | str) -> Column:
    """``10000 * part / whole`` rounded half up, in integer arithmetic (no float error)."""
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    return F.when(w > 0, F.call_function("div", p * 20000 + w, w * 2))


def round_percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, as decimal(5,2); 201 of 20000 is 1.01."""
    return (basis_points(part, whole).cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast(PERCENT)


def unrounded_share(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; 0 when the whole is 0."""
    w = _col(whole).cast("double")
    return F.when(w > 0, F.lit(100.0) * _col(part).cast("double") / w).otherwise(F.lit(0.0))
