"""Named approximate reports and reproducible test copies of the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import scoring, sketches, testcopies
from loanbook.plans import tables
from loanbook.plans.sqltext import finite_sql


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct borrowers within 2% relative error, and the row count."""
    return sketches.approx_distinct_customers(tables.loan_records(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-score quantiles within 0.1% rank error."""
    return sketches.approx_score_quantiles(scoring.score_only(tables.loan_records(spark, tables_dir)))


def approx_amount_quantiles_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile amount per purpose."""
    return sketches.approx_amount_quantiles_by_purpose(tables.loan_records(spark, tables_dir))


def approx_customer_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowers holding at least 1% of all loan rows."""
    return sketches.customer_heavy_hitters(tables.loan_records(spark, tables_dir), 0.01)


def round_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan table with numeric fields rounded and clamped to their domains."""
    return testcopies.round_clip(tables.loan_records(spark, tables_dir))


def _round_sql(col: str, d: int, lo=None, hi=None) -> str:
    r = f"round_even({col} * {10 ** d}.0, 0) / {10 ** d}.0"
    if lo is None:
        return f"{r} AS {col}"
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN {col} ELSE least(greatest({r}, {lo}), {hi}) END AS {col}"


ROUND_CLIP_SQL = (
    "SELECT loan_id, customer_id, "
    + _round_sql("loan_amount", 2)
    + ", "
    + _round_sql("interest_rate", 2, 1.0, 15.0)
    + ", start_date, end_date, payment_frequency, loan_purpose, "
    + ", ".join(
        [
            _round_sql("credit_score", 0, 300.0, 850.0),
            _round_sql("debt_to_income_ratio", 3, 0.0, 1.0),
            _round_sql("payment_history_score", 0, 0.0, 100.0),
        ]
    )
    + ", batch_id, received_at FROM loan_records"
)

HEAVY_HITTER_EXACT_SQL = f"""
SELECT customer_id, count(*) AS approx_rows, count(*) / (SELECT count(*) FROM loan_records) AS share
FROM loan_records WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM loan_records)
"""

AMOUNT_ROWS_BY_PURPOSE_SQL = f"""
SELECT loan_purpose, count({finite_sql('loan_amount')}) AS n_rows FROM loan_records
WHERE loan_purpose IS NOT NULL GROUP BY loan_purpose HAVING count({finite_sql('loan_amount')}) > 0
"""


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A test copy with 2% of credit scores blanked, reproducibly (seed 42)."""
    return testcopies.inject_nulls(tables.loan_records(spark, tables_dir), "credit_score", 0.02, 42)


def inject_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A test copy with 1% of amounts multiplied by 5, reproducibly (seed 42)."""
    return testcopies.inject_outliers(tables.loan_records(spark, tables_dir), "loan_amount", 0.01, 5.0, 42)
