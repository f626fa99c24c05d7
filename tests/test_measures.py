"""Exact yield per hectare: equal to decimal arithmetic with rounding half away from zero."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mateflow.functions import per_hectare

LIMIT = Decimal("99999999.99")


def _expected(kilos, hundredths):
    if hundredths is None or hundredths <= 0:
        return Decimal("0.00")
    if kilos is None:
        return None
    value = (Decimal(kilos) / (Decimal(hundredths) / 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) <= LIMIT else None


cases = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1), st.integers(-2**62, 2**62)),
    st.one_of(st.none(), st.integers(-10**4, 10**4), st.integers(1, 9_999_999_999))), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases)
def test_yield_matches_decimal_arithmetic(spark, rows):
    from decimal import getcontext
    getcontext().prec = 60
    df = spark.createDataFrame([(k, None if h is None else Decimal(h) / 100) for k, h in rows],
                               "kilos bigint, hectares decimal(10,2)")
    got = [r[0] for r in df.select(per_hectare(F.col("kilos"), F.col("hectares"))).collect()]
    assert got == [_expected(k, h) for k, h in rows]
