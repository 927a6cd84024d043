"""Division by counting, by difference, and a plain set model agree on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators.division import divide, divide_by_difference, missing_pairs

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
items = st.one_of(st.none(), st.sampled_from(["x", "y", "z", "w"]))
groups = st.sampled_from(["g1", "g2", "g3"])


def model(dividend, divisor):
    out, gaps = set(), set()
    for g in {g for g, _ in divisor}:
        need = {i for gg, i in divisor if gg == g}
        held = {}
        for k, i in dividend:
            if i is not None and i in need:
                held.setdefault(k, set()).add(i)
        for k, have in held.items():
            missing = {i for i in need if i is None or k is None or i not in have}
            gaps |= {(g, k, i) for i in missing}
            if not missing:
                out.add((g, k))
    return out, gaps


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dividend=st.lists(st.tuples(keys, items), max_size=14),
       divisor=st.lists(st.tuples(groups, items), max_size=7))
def test_three_formulations_agree(spark, dividend, divisor):
    a = spark.createDataFrame(dividend, "k string, i string")
    b = spark.createDataFrame(divisor, "g string, i string")
    expected, expected_gaps = model(dividend, divisor)
    by_count = {tuple(r) for r in divide(a, b, "k", "i", groups="g").collect()}
    by_difference = {tuple(r) for r in divide_by_difference(a, b, "k", "i", groups="g").collect()}
    gaps = {tuple(r) for r in missing_pairs(a, b, "k", "i", groups="g").collect()}
    assert by_count == by_difference == expected
    assert gaps == expected_gaps
