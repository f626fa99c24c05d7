"""Yield per hectare and bounded decimals, computed exactly."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounded_decimal(value: Column, precision: int, scale: int) -> Column:
    """``value`` as DECIMAL(precision, scale), or null when it does not fit (never an overflow error)."""
    limit = Decimal(10) ** (precision - scale) - Decimal(1).scaleb(-scale)
    return F.when(F.abs(value) <= F.lit(limit), value).cast(f"decimal({precision},{scale})")


def per_hectare(kilos: Column, hectares: Column, precision: int = 10, scale: int = 2) -> Column:
    """Kilos per hectare, rounded half away from zero to 2 decimals, in exact arithmetic.

    0.00 when the area is null, zero or negative (an unusable area, or no lot at all); null when the
    kilos are null or the rounded value does not fit DECIMAL(precision, scale).

    With the area ``h`` in hundredths of a hectare, the yield in hundredths is
    ``floor((20000 * |kilos| + h) / (2 * h))`` with the sign of the kilos. The operand types are kept
    narrow so that Spark divides at scale 12, finer than 1 / (2 * h) for any DECIMAL(10,2) area, so the
    floor is exact for any BIGINT kilos (dividing first and rounding afterwards could round twice).
    """
    h = (hectares * 100).cast("decimal(10,0)")
    k = kilos.cast("decimal(19,0)")
    num = F.abs(k) * F.lit(20000).cast("decimal(5,0)") + h
    den = h * F.lit(2).cast("decimal(1,0)")
    quotient = F.floor(num / den)
    hundredths = F.when(k < 0, -quotient).otherwise(quotient).cast("decimal(24,0)")
    value = (hundredths / F.lit(100).cast("decimal(3,0)")).cast("decimal(24,2)")
    usable = hectares.isNotNull() & (hectares > 0)
    return (F.when(~usable, F.lit(0).cast(f"decimal({precision},{scale})"))
            .otherwise(bounded_decimal(value, precision, scale)))
