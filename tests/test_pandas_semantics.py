"""The analyses against pandas on small made-up frames with NULL, NaN and
odd keys: the pandas behaviour the analyses reproduce on Spark."""

import math

import numpy as np
import pandas as pd

from loanbook.operators import reports, testcopies

ROWS = [
    # risk_category, loan_purpose, loan_amount, start_date, risk_score, loan_duration_days, interest_rate
    ("Low Risk", "EDUCATION", 1000.125, "2023-01-05", 10.0, 365, 5.0),
    ("Low Risk", "EDUCATION", 2000.0, "2023-01-20", 20.0, 180, 6.5),
    ("High Risk", "BUSINESS", 5000.0, "2023-02-01", 400.0, 730, None),
    ("High Risk", "BUSINESS", None, "2023-02-11", float("nan"), 1095, 7.0),
    ("Medium Risk", None, 3000.0, "2023-03-01", 50.0, 365, 4.0),
    ("High Risk", "Business ", 7000.0, "bad", 700.0, None, 9.0),
    ("Low Risk", "EDUCATION", float("nan"), "2023-03-15", 15.0, -3, 3.0),
]
COLS = "risk_category string, loan_purpose string, loan_amount double, start_date string, risk_score double, loan_duration_days int, interest_rate double"


def _pdf():
    return pd.DataFrame(ROWS, columns=[c.split()[0] for c in COLS.split(", ")])


def test_amount_pivot_like_pandas(spark):
    got = {(r.risk_category, r.loan_purpose): r.mean_amount for r in reports.amount_pivot(spark.createDataFrame(ROWS, COLS)).collect()}
    pdf = _pdf().dropna(subset=["loan_purpose"])
    table = pdf.pivot_table(values="loan_amount", index="risk_category", columns="loan_purpose", aggfunc="mean").round(2)
    want = {(b, p): v for (b, p), v in table.stack().items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k]


def test_monthly_like_pandas(spark):
    got = reports.monthly_metrics(spark.createDataFrame(ROWS, COLS)).collect()
    pdf = _pdf()
    pdf["month"] = pd.to_datetime(pdf["start_date"], errors="coerce", format="%Y-%m-%d").dt.to_period("M").astype(str)
    pdf = pdf[pdf["month"] != "NaT"]
    g = pdf.groupby("month").agg(
        total_loan_amount=("loan_amount", "sum"), avg_risk_score=("risk_score", "mean"), avg_loan_duration=("loan_duration_days", "mean")
    )
    assert [r.month for r in got] == list(g.index)
    for r in got:
        w = g.loc[r.month]
        assert math.isclose(r.total_loan_amount, w.total_loan_amount)
        assert math.isclose(r.avg_risk_score, w.avg_risk_score)
        assert math.isclose(r.avg_loan_duration, w.avg_loan_duration)


def test_correlation_like_pandas(spark):
    fields = ("loan_amount", "interest_rate", "risk_score", "loan_duration_days")
    got = {(r.field_x, r.field_y): r.correlation for r in reports.correlation_matrix(spark.createDataFrame(ROWS, COLS), fields).collect()}
    want = _pdf()[list(fields)].astype(float).corr()
    for a in fields:
        for b in fields:
            w = want.loc[a, b]
            if np.isnan(w):
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], w, rel_tol=1e-12, abs_tol=1e-12)
