"""The distributed AUC against a brute-force count over all pairs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.operators import ranking


def brute_force(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return len(pos), len(neg), None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return len(pos), len(neg), wins / (len(pos) * len(neg))


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
        st.integers(0, 1),
    ),
    min_size=0,
    max_size=400,
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_auc_matches_all_pairs(spark, rows):
    df = spark.createDataFrame(rows, "s double, y int")
    got = ranking.auc(df, "s", "y", buckets=16).first()
    n_pos, n_neg, want = brute_force(rows)
    assert (got.n_pos, got.n_neg) == (n_pos, n_neg)
    if want is None:
        assert got.auc is None and got.gini is None
    else:
        assert abs(got.auc - want) < 1e-12 and abs(got.gini - (2 * want - 1)) < 1e-12
