"""Pairwise-complete correlations against pandas on generated rows with
random gaps (NULL and NaN) and constant stretches."""

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.operators import reports

FIELDS = ("a", "b", "c", "d")

value = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([1.0, 2.0, 2.0, 3.0]),
    # Magnitudes where squares and cross products are normal doubles: the
    # pair sums are raw moments, so values near the underflow limit are out
    # of their numerical range.
    st.floats(-1000, 1000, allow_nan=False, allow_infinity=False).filter(lambda v: v == 0 or abs(v) >= 1e-100),
)
rows = st.lists(st.tuples(value, value, value, value), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_correlation_matches_pandas(spark, data):
    df = spark.createDataFrame(data, "a double, b double, c double, d double")
    got = {(r.field_x, r.field_y): r.correlation for r in reports.correlation_matrix(df, FIELDS).collect()}
    assert len(got) == 16
    pdf = pd.DataFrame(data, columns=list(FIELDS), dtype=float)
    for x in FIELDS:
        for y in FIELDS:
            both = pdf[[x, y]].dropna()
            xs, ys = both[x].to_numpy(), both[y].to_numpy()
            if len(both) < 2 or np.ptp(xs) == 0 or np.ptp(ys) == 0:
                assert got[(x, y)] is None, (x, y)
                continue
            want = 1.0 if x == y else float(np.corrcoef(xs, ys)[0, 1])
            assert got[(x, y)] is not None and math.isclose(got[(x, y)], want, rel_tol=1e-6, abs_tol=1e-6), (x, y)
