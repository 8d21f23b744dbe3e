"""Property checks of the exact arithmetic and the number cleaner against plain Python."""

import math
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from churnscope.functions import columns as C

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _half_up(x: Fraction, places: int) -> float:
    """Round a non-negative fraction half up to ``places`` decimals, exactly."""
    n = math.floor(x * 10 ** places + Fraction(1, 2))
    return float(Fraction(n, 10 ** places))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 6), st.integers(1, 10 ** 6)), min_size=1, max_size=20))
def test_rate_pct_is_exact_half_up(spark, pairs):
    rows = [(min(k, n), n) for k, n in pairs]
    got = [r[0] for r in spark.createDataFrame(rows, "k long, n long").select(C.rate_pct("k", "n")).collect()]
    assert got == [_half_up(Fraction(100 * k, n), 2) for k, n in rows]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(0, 10 ** 5)), min_size=1, max_size=20))
def test_mean_cents_is_exact_half_away_from_zero(spark, pairs):
    got = [r[0] for r in spark.createDataFrame(pairs, "s long, n long")
           .select(C.mean_cents_rounded("s", "n")).collect()]
    for (s, n), g in zip(pairs, got):
        if n == 0:
            assert g is None
        else:
            exp = _half_up(Fraction(abs(s), n), 0) / 100.0
            assert g == (-exp if s < 0 else exp)


texts = st.one_of(
    st.from_regex(NUMBER, fullmatch=True).map(lambda t: t[:30]),
    st.text(alphabet=" 0123456789.,eE+-naNIfy", max_size=12),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_clean_number_matches_python(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "t string")
           .select(C.clean_number("t")).collect()]
    for v, g in zip(values, got):
        t = v.strip(" ")
        exp = 0.0
        if NUMBER.fullmatch(t):
            x = float(t)
            exp = x if math.isfinite(x) else 0.0
        assert g == exp, v
