"""Approximate reports checked against exact answers; test copies checked for
reproducibility and error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from loanbook.operators import testcopies
from loanbook.plans import portfolio, sketches
from tests.conftest import assert_matches_sql, duck, rows_of_duck


def _rank_ok(values: np.ndarray, v: float, q: float, eps: float = 0.001) -> bool:
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below <= (q + eps) * n and at_or_below >= (q - eps) * n


def test_approx_distinct(spark, tdir):
    row = sketches.approx_distinct_customers(spark, tdir).first()
    exact, n = duck(tdir).sql("SELECT count(DISTINCT customer_id), count(*) FROM loan_records").fetchall()[0]
    assert row.n_rows == n
    assert abs(row.approx_customers - exact) <= 0.02 * exact


def test_score_quantiles_rank_error(spark, tdir):
    scores = np.array(
        [r[0] for r in rows_of_duck(tdir, f"SELECT risk_score FROM ({portfolio.SCORED_LOANS_SQL}) WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)")]
    )
    got = sketches.approx_score_quantiles(spark, tdir).collect()
    assert [r.q for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        assert r.score in set(scores.tolist())
        assert _rank_ok(scores, r.score, r.q)


def test_amount_quantiles_by_purpose(spark, tdir):
    rows = duck(tdir).sql(
        "SELECT loan_purpose, loan_amount FROM loan_records WHERE loan_purpose IS NOT NULL AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)"
    ).fetchall()
    by = {}
    for p, a in rows:
        by.setdefault(p, []).append(a)
    got = sketches.approx_amount_quantiles_by_purpose(spark, tdir).collect()
    assert {r.loan_purpose for r in got} == set(by)
    for r in got:
        vals = np.array(by[r.loan_purpose])
        assert r.n_rows == len(vals)
        assert _rank_ok(vals, r.median_amount, 0.5) and _rank_ok(vals, r.p90_amount, 0.9)


def test_heavy_hitters(spark, tdir):
    assert_matches_sql(sketches.approx_customer_heavy_hitters(spark, tdir), tdir, sketches.HEAVY_HITTER_EXACT_SQL)


def test_round_clip(spark, tdir):
    assert_matches_sql(sketches.round_clip(spark, tdir), tdir, sketches.ROUND_CLIP_SQL)


def test_round_clip_edge_cases(spark):
    df = spark.createDataFrame(
        [(0.125, 1.015, None), (0.545, float("nan"), 10.0), (1.015, 20.0, 900.0)],
        "loan_amount double, interest_rate double, credit_score double",
    )
    out = testcopies.round_clip(df, (("loan_amount", 2, None, None), ("interest_rate", 2, 1.0, 15.0), ("credit_score", 0, 300.0, 850.0))).collect()
    assert [r.loan_amount for r in out] == [0.12, 0.55, 1.01]
    assert out[0].interest_rate == 1.01 and math.isnan(out[1].interest_rate) and out[2].interest_rate == 15.0
    assert [r.credit_score for r in out] == [None, 300.0, 850.0]


def _changed_fraction(spark, tdir, fn, column):
    base = spark.read.parquet(f"{tdir}/loan_records.parquet")
    out = fn(spark, tdir)
    assert out.count() == base.count()
    assert out.columns == base.columns
    return base, out


def test_inject_nulls_reproducible(spark, tdir):
    base, out = _changed_fraction(spark, tdir, sketches.inject_nulls, "credit_score")
    again = testcopies.inject_nulls(base.repartition(7), "credit_score", 0.02, 42)
    a = sorted(map(tuple, out.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b or repr(a) == repr(b)
    n = base.where(F.col("credit_score").isNotNull()).count()
    blanked = n - out.where(F.col("credit_score").isNotNull()).count()
    p = 0.02
    assert abs(blanked / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_inject_outliers_exact_factor(spark, tdir):
    base, out = _changed_fraction(spark, tdir, sketches.inject_outliers, "loan_amount")
    cols = [c for c in base.columns if c != "loan_amount"]
    joined = (
        base.withColumn("_k", F.monotonically_increasing_id())
        .select(*[F.col(c) for c in base.columns], F.xxhash64(*base.columns).alias("h"))
        .groupBy("h").agg(F.first("loan_amount").alias("a0"))
    )
    changed = (
        out.select(F.xxhash64(*[F.col(c) if c != "loan_amount" else F.col(c) / 5.0 for c in base.columns]).alias("h"), "loan_amount")
        .join(joined, "h")
        .where(F.col("loan_amount") == F.col("a0") * 5.0)
        .count()
    )
    n = base.where(F.col("loan_amount").isNotNull()).count()
    p = 0.01
    assert abs(changed / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.002
    assert cols
