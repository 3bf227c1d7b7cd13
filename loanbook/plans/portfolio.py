"""Named portfolio reports over a folder of loan tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Beside each one, a ``*_SQL`` constant states in DuckDB SQL what it returns
over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import reports, scoring
from loanbook.plans import tables
from loanbook.plans.sqltext import band_sql, finite_sql, money_sum_sql, readable_date_sql, score_sql
from loanbook.rules import DEFAULT_BANDS, DEFAULT_RULES


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.scored_loans(tables.loan_records(spark, tables_dir), DEFAULT_RULES)


# --- scored_loans ----------------------------------------------------------


def scored_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan row with its weighted features, raw risk score, band and
    duration in days, under the default rules."""
    return scored(spark, tables_dir)


SCORED_LOANS_SQL = f"""
SELECT *,
  {band_sql('risk_score', DEFAULT_BANDS)} AS risk_category,
  CAST(date_diff('day', {readable_date_sql('start_date')}, {readable_date_sql('end_date')}) AS INTEGER)
    AS loan_duration_days
FROM (
  SELECT *,
    credit_score * CAST(-0.4 AS DOUBLE) AS credit_score_weighted,
    debt_to_income_ratio * CAST(0.3 AS DOUBLE) AS debt_to_income_ratio_weighted,
    payment_history_score * CAST(-0.2 AS DOUBLE) AS payment_history_score_weighted,
    loan_amount * CAST(0.1 AS DOUBLE) AS loan_amount_weighted,
    {score_sql(DEFAULT_RULES.weights)} AS risk_score
  FROM loan_records
)
"""


# --- band counts -------------------------------------------------------------


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows per risk band under the default rules; NULL or NaN scores are
    'High Risk'."""
    return reports.risk_distribution(scoring.score_only(tables.loan_records(spark, tables_dir)))


RISK_DISTRIBUTION_SQL = f"""
SELECT risk_category, count(*) AS n_rows FROM ({SCORED_LOANS_SQL}) GROUP BY risk_category
"""


def risk_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each band's share of all loan rows (the portfolio pie chart)."""
    return reports.risk_share(scoring.score_only(tables.loan_records(spark, tables_dir)))


RISK_SHARE_SQL = f"""
SELECT risk_category, n_rows, n_rows / sum(n_rows) OVER () AS share FROM ({RISK_DISTRIBUTION_SQL})
"""


def risk_distribution_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows per (purpose, band); purposes compare exactly, NULL is a group."""
    return reports.risk_distribution_by_purpose(scoring.score_only(tables.loan_records(spark, tables_dir)))


RISK_DISTRIBUTION_BY_PURPOSE_SQL = f"""
SELECT loan_purpose, risk_category, count(*) AS n_rows FROM ({SCORED_LOANS_SQL}) GROUP BY ALL
"""


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per 50-point risk-score bucket; NULL/NaN scores share one bucket."""
    return reports.score_histogram(scoring.score_only(tables.loan_records(spark, tables_dir)), 50.0)


SCORE_HISTOGRAM_SQL = f"""
SELECT CAST(floor({finite_sql('risk_score')} / 50.0) * 50.0 AS DOUBLE) AS bucket_start, count(*) AS n_rows
FROM ({SCORED_LOANS_SQL}) GROUP BY ALL
"""


# --- summary -------------------------------------------------------------------


def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row portfolio summary: loans, band map, mean duration, total
    value and the report time."""
    return reports.portfolio_summary(scored(spark, tables_dir))


PORTFOLIO_TOTALS_SQL = f"""
SELECT count(*) AS total_loans,
       avg(loan_duration_days) AS avg_loan_duration,
       {money_sum_sql('loan_amount')} AS total_loan_value
FROM ({SCORED_LOANS_SQL})
"""


# --- analyses ------------------------------------------------------------------


def amount_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per (band, purpose) heat-map cell, half-even to 2 decimals."""
    return reports.amount_pivot(scoring.score_only(tables.loan_records(spark, tables_dir)))


AMOUNT_PIVOT_SQL = f"""
SELECT risk_category, loan_purpose, round_even(avg(loan_amount) * 100, 0) / 100 AS mean_amount
FROM ({SCORED_LOANS_SQL})
WHERE loan_purpose IS NOT NULL AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)
GROUP BY ALL
"""


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start month: amount lent, mean finite score, mean duration."""
    return reports.monthly_metrics(scored(spark, tables_dir))


MONTHLY_METRICS_SQL = f"""
SELECT strftime({readable_date_sql('start_date')}, '%Y-%m') AS month,
       coalesce({money_sum_sql('loan_amount')}, 0) AS total_loan_amount,
       avg({finite_sql('risk_score')}) AS avg_risk_score,
       avg(loan_duration_days) AS avg_loan_duration
FROM ({SCORED_LOANS_SQL})
WHERE {readable_date_sql('start_date')} IS NOT NULL
GROUP BY ALL ORDER BY month
"""


def cumulative_monthly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount lent per start month and its running total."""
    return reports.cumulative_monthly_value(monthly_metrics(spark, tables_dir))


CUMULATIVE_MONTHLY_VALUE_SQL = f"""
SELECT month, total_loan_amount,
       CAST(sum(CAST(total_loan_amount AS DECIMAL(38, 10)))
            OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_amount
FROM ({MONTHLY_METRICS_SQL})
"""


def monthly_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount lent per (start month, band)."""
    return reports.monthly_risk_distribution(scoring.score_only(tables.loan_records(spark, tables_dir)))


MONTHLY_RISK_DISTRIBUTION_SQL = f"""
SELECT strftime({readable_date_sql('start_date')}, '%Y-%m') AS month, risk_category,
       count(*) AS n_rows, coalesce({money_sum_sql('loan_amount')}, 0) AS total_loan_amount
FROM ({SCORED_LOANS_SQL})
WHERE {readable_date_sql('start_date')} IS NOT NULL
GROUP BY ALL
"""


def _corr_sql(group_cols: str, where: str) -> str:
    fields = reports.CORRELATION_FIELDS
    pairs = []
    for a in fields:
        for b in fields:
            fa, fb = finite_sql(f"CAST({a} AS DOUBLE)"), finite_sql(f"CAST({b} AS DOUBLE)")
            both = f"{fa} IS NOT NULL AND {fb} IS NOT NULL"
            n = f"count(*) FILTER (WHERE {both})"
            vx = f"var_pop({fa}) FILTER (WHERE {both})"
            vy = f"var_pop({fb}) FILTER (WHERE {both})"
            if a == b:
                corr = f"CASE WHEN {n} >= 2 AND {vx} > 0 THEN 1.0 END"
            else:
                cov = f"covar_pop({fb}, {fa}) FILTER (WHERE {both})"
                corr = f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN {cov} / sqrt({vx} * {vy}) END"
            sel = f"{group_cols + ', ' if group_cols else ''}'{a}' AS field_x, '{b}' AS field_y, CAST({corr} AS DOUBLE) AS correlation"
            gb = f" GROUP BY {group_cols}" if group_cols else ""
            pairs.append(f"SELECT {sel} FROM ({SCORED_LOANS_SQL}) {where}{gb}")
    return "\nUNION ALL\n".join(pairs)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of amount, rate, credit score, debt ratio, risk score and
    duration, with NULL/NaN dropped pair by pair."""
    return reports.correlation_matrix(scored(spark, tables_dir))


CORRELATION_MATRIX_SQL = _corr_sql("", "")


def correlation_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix per loan purpose."""
    return reports.correlation_by_purpose(scored(spark, tables_dir))


CORRELATION_BY_PURPOSE_SQL = _corr_sql("loan_purpose", "WHERE loan_purpose IS NOT NULL")


def summary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, value and band counts per source system of the delivering batch."""
    loans = scoring.score_only(tables.loan_records(spark, tables_dir))
    return reports.summary_by_source(loans, tables.load(spark, tables_dir, "batch_manifest"))


SUMMARY_BY_SOURCE_SQL = f"""
SELECT m.source_system, count(*) AS n_rows, {money_sum_sql('s.loan_amount')} AS total_loan_value,
       count(*) FILTER (WHERE s.risk_category = 'Low Risk') AS n_low,
       count(*) FILTER (WHERE s.risk_category = 'Medium Risk') AS n_medium,
       count(*) FILTER (WHERE s.risk_category = 'High Risk') AS n_high
FROM ({SCORED_LOANS_SQL}) s LEFT JOIN batch_manifest m USING (batch_id)
GROUP BY m.source_system
"""
