"""Portfolio reports compared with their reference SQL."""

import pytest

from loanbook.plans import portfolio
from tests.conftest import assert_matches_sql, close, rows_of_duck

CASES = [
    ("scored_loans", portfolio.scored_loans, portfolio.SCORED_LOANS_SQL),
    ("risk_distribution", portfolio.risk_distribution, portfolio.RISK_DISTRIBUTION_SQL),
    ("risk_share", portfolio.risk_share, portfolio.RISK_SHARE_SQL),
    ("risk_distribution_by_purpose", portfolio.risk_distribution_by_purpose, portfolio.RISK_DISTRIBUTION_BY_PURPOSE_SQL),
    ("score_histogram", portfolio.score_histogram, portfolio.SCORE_HISTOGRAM_SQL),
    ("amount_pivot", portfolio.amount_pivot, portfolio.AMOUNT_PIVOT_SQL),
    ("monthly_metrics", portfolio.monthly_metrics, portfolio.MONTHLY_METRICS_SQL),
    ("cumulative_monthly_value", portfolio.cumulative_monthly_value, portfolio.CUMULATIVE_MONTHLY_VALUE_SQL),
    ("monthly_risk_distribution", portfolio.monthly_risk_distribution, portfolio.MONTHLY_RISK_DISTRIBUTION_SQL),
    ("correlation_matrix", portfolio.correlation_matrix, portfolio.CORRELATION_MATRIX_SQL),
    ("correlation_by_purpose", portfolio.correlation_by_purpose, portfolio.CORRELATION_BY_PURPOSE_SQL),
    ("summary_by_source", portfolio.summary_by_source, portfolio.SUMMARY_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tdir, name, fn, sql):
    assert_matches_sql(fn(spark, tdir), tdir, sql, rel=1e-9, abs_=1e-9)


def test_portfolio_summary(spark, tdir):
    got = portfolio.portfolio_summary(spark, tdir).collect()
    assert len(got) == 1
    row = got[0]
    totals = rows_of_duck(tdir, portfolio.PORTFOLIO_TOTALS_SQL)[0]
    assert row.total_loans == totals[0]
    assert close(row.avg_loan_duration, totals[1])
    assert close(row.total_loan_value, totals[2], rel=1e-9)
    dist = dict(rows_of_duck(tdir, portfolio.RISK_DISTRIBUTION_SQL))
    assert dict(row.risk_distribution) == dist
    assert len(row.report_time) == 19


def test_scoring_keeps_rows_and_has_no_exchange(spark, tdir):
    df = portfolio.scored_loans(spark, tdir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_amount_pivot_wide_matches_long_form(spark, tdir):
    from loanbook.operators import reports, scoring
    from loanbook.plans import tables
    from loanbook.rules import LOAN_PURPOSES

    wide = reports.amount_pivot_wide(scoring.score_only(tables.loan_records(spark, tdir)), LOAN_PURPOSES)
    purposes = wide.columns[1:]
    assert purposes == sorted(LOAN_PURPOSES)
    cells = {}
    for r in wide.collect():
        for p in purposes:
            if r[p] is not None:
                cells[(r["risk_category"], p)] = r[p]
    long_form = {
        (r.risk_category, r.loan_purpose): r.mean_amount
        for r in portfolio.amount_pivot(spark, tdir).collect()
        if r.loan_purpose in LOAN_PURPOSES
    }
    assert cells == long_form
