"""Exact money arithmetic agrees with Python decimals."""

from decimal import ROUND_DOWN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.functions.money import line_value, truncated_mean

amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=4)
prices = st.one_of(st.none(), st.decimals(min_value=Decimal("0"), max_value=Decimal("99999"), places=4))
discounts = st.decimals(min_value=Decimal("0"), max_value=Decimal("0.2"), places=4)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), amounts), min_size=1, max_size=12))
def test_truncated_mean_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(19,4)")
    got = df.select(truncated_mean("x")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
        return
    exact = sum(present) / len(present)
    expected = exact.quantize(Decimal("0.0001"), rounding=ROUND_DOWN)
    assert got == expected


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 10_000), prices, discounts), min_size=1, max_size=10))
def test_line_value_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "qty int, unit_price decimal(19,4), unit_price_discount decimal(10,4)")
    got = [r[0] for r in df.select(line_value()).collect()]
    expected = [None if p is None else Decimal(q) * p * (1 - d) for q, p, d in rows]
    assert got == expected
