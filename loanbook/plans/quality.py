"""Named data-quality reports over a folder of loan tables, each with its
reference SQL (DuckDB dialect) beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import batches, quality
from loanbook.plans import tables
from loanbook.plans.sqltext import finite_sql, readable_date_sql
from loanbook.rules import DEFAULT_RULES

_REQ = DEFAULT_RULES.required
_NUM = DEFAULT_RULES.numeric


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per required field of the loan table, zeros included."""
    return quality.null_counts(tables.loan_records(spark, tables_dir), _REQ)


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS null_count FROM loan_records" for f in _REQ
)


def numeric_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each numeric field's finite values."""
    return quality.numeric_moments(tables.loan_records(spark, tables_dir), _NUM)


NUMERIC_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({finite_sql(f)}) AS n_values, avg({finite_sql(f)}) AS mean, "
    f"stddev_samp({finite_sql(f)}) AS stddev FROM loan_records"
    for f in _NUM
)


def _outlier_filter(f: str) -> str:
    return (
        f"{f} IS NOT NULL AND NOT isnan({f}) AND s.s{f} > 0 AND "
        f"({f} > s.m{f} + 3 * s.s{f} OR {f} < s.m{f} - 3 * s.s{f})"
    )


_MOMENTS_CTE = "s AS (SELECT " + ", ".join(
    f"avg({finite_sql(f)}) AS m{f}, stddev_samp({finite_sql(f)}) AS s{f}" for f in _NUM
) + " FROM loan_records)"


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values more than three sample deviations from the mean, per numeric field."""
    return quality.outlier_counts(tables.loan_records(spark, tables_dir), _NUM, 3.0)


OUTLIER_COUNTS_SQL = f"WITH {_MOMENTS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) FILTER (WHERE {_outlier_filter(f)}) AS outlier_count FROM loan_records, s"
    for f in _NUM
)


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing a NULL or outlier check, with the checks they fail."""
    return quality.flagged_rows(tables.loan_records(spark, tables_dir), DEFAULT_RULES)


_VIOLATIONS_SQL = (
    "list_filter(["
    + ", ".join([f"CASE WHEN {f} IS NULL THEN 'null:{f}' END" for f in _REQ] + [f"CASE WHEN {_outlier_filter(f)} THEN 'outlier:{f}' END" for f in _NUM])
    + "], lambda x: x IS NOT NULL)"
)

FLAGGED_ROWS_SQL = f"""
WITH {_MOMENTS_CTE}
SELECT loan_id, batch_id, received_at, violations FROM (
  SELECT loan_id, batch_id, received_at, {_VIOLATIONS_SQL} AS violations FROM loan_records, s
) WHERE len(violations) > 0
"""


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, NULL counts, outlier counts and the pass/fail status."""
    return quality.validation_report(tables.loan_records(spark, tables_dir), DEFAULT_RULES)


VALIDATION_REPORT_SQL = f"""
WITH counts AS (
  SELECT 'total_records' AS check_name, CAST(NULL AS VARCHAR) AS field, count(*) AS n_rows FROM loan_records
  UNION ALL SELECT 'null_count', field, null_count FROM ({NULL_COUNTS_SQL})
  UNION ALL SELECT 'outlier_count', field, outlier_count FROM ({OUTLIER_COUNTS_SQL})
)
SELECT check_name, field, n_rows,
       (SELECT coalesce(sum(n_rows), 0) = 0 FROM counts WHERE check_name = 'null_count') AS validation_status
FROM counts
"""


def validation_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered batch: rows, rows with a NULL required field, status and
    whether the manifest has the batch."""
    return quality.validation_by_batch(
        tables.loan_records(spark, tables_dir), tables.load(spark, tables_dir, "batch_manifest"), _REQ
    )


VALIDATION_BY_BATCH_SQL = f"""
SELECT r.batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE {' OR '.join(f'{f} IS NULL' for f in _REQ)}) AS n_rows_with_null,
       count(*) FILTER (WHERE {' OR '.join(f'{f} IS NULL' for f in _REQ)}) = 0 AS validation_status,
       r.batch_id IN (SELECT batch_id FROM batch_manifest) AS in_manifest
FROM loan_records r GROUP BY r.batch_id
"""


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and reversed loan dates."""
    return quality.date_quality_report(tables.loan_records(spark, tables_dir))


_S, _E = readable_date_sql("start_date"), readable_date_sql("end_date")
DATE_QUALITY_REPORT_SQL = f"""
SELECT 'start_date_null' AS check_name, count(*) FILTER (WHERE start_date IS NULL) AS n_rows FROM loan_records
UNION ALL SELECT 'start_date_unreadable', count(*) FILTER (WHERE start_date IS NOT NULL AND {_S} IS NULL) FROM loan_records
UNION ALL SELECT 'end_date_null', count(*) FILTER (WHERE end_date IS NULL) FROM loan_records
UNION ALL SELECT 'end_date_unreadable', count(*) FILTER (WHERE end_date IS NOT NULL AND {_E} IS NULL) FROM loan_records
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE {_E} < {_S}) FROM loan_records
"""


def duplicate_loan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows delivered more than once, with the number of copies."""
    return quality.duplicate_loan_rows(tables.loan_records(spark, tables_dir))


DUPLICATE_LOAN_ROWS_SQL = """
SELECT loan_id, received_at, count(*) AS n_copies FROM loan_records
GROUP BY loan_id, customer_id, loan_amount, interest_rate, start_date, end_date, payment_frequency, loan_purpose,
         credit_score, debt_to_income_ratio, payment_history_score, batch_id, received_at
HAVING count(*) > 1
"""


def conflicting_loan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans sent with several receipt times and the fields that differ."""
    return quality.conflicting_loan_versions(tables.loan_records(spark, tables_dir))


CONFLICTING_LOAN_VERSIONS_SQL = (
    "SELECT loan_id, count(DISTINCT received_at) AS n_versions, min(received_at) AS first_received_at, "
    "max(received_at) AS last_received_at, list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + CAST(bool_or({c} IS NULL) AS INTEGER) > 1 THEN '{c}' END"
        for c in quality.VALUE_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS changed_fields FROM loan_records GROUP BY loan_id HAVING count(DISTINCT received_at) >= 2"
)


def category_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct frequency and purpose text with its rows and whether it
    is canonical."""
    return quality.category_value_profile(tables.loan_records(spark, tables_dir))


CATEGORY_VALUE_PROFILE_SQL = """
SELECT 'payment_frequency' AS field, payment_frequency AS value, count(*) AS n_rows,
       coalesce(payment_frequency IN ('MONTHLY', 'WEEKLY', 'BIWEEKLY'), false) AS canonical
FROM loan_records GROUP BY payment_frequency
UNION ALL
SELECT 'loan_purpose', loan_purpose, count(*),
       coalesce(loan_purpose IN ('DEBT_CONSOLIDATION', 'HOME_IMPROVEMENT', 'MAJOR_PURCHASE', 'BUSINESS', 'EDUCATION'), false)
FROM loan_records GROUP BY loan_purpose
"""


def batch_format_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader each delivered file needs, from its path suffix."""
    return batches.batch_format_dispatch(tables.load(spark, tables_dir, "batch_manifest"))


BATCH_FORMAT_DISPATCH_SQL = """
SELECT batch_id, path, string_split(path, '.')[-1] AS suffix,
       CASE string_split(path, '.')[-1] WHEN 'csv' THEN 'csv' WHEN 'parquet' THEN 'parquet' END AS format,
       string_split(path, '.')[-1] IN ('csv', 'parquet') AS accepted
FROM batch_manifest
"""


def batch_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against received rows per batch, manifest gaps included."""
    return batches.batch_row_reconciliation(
        tables.load(spark, tables_dir, "batch_manifest"), tables.loan_records(spark, tables_dir)
    )


BATCH_ROW_RECONCILIATION_SQL = """
WITH a AS (SELECT batch_id, count(*) AS actual_rows FROM loan_records GROUP BY batch_id)
SELECT coalesce(m.batch_id, a.batch_id) AS batch_id, m.declared_rows, coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN m.batch_id IS NULL THEN 'not_in_manifest'
            WHEN m.declared_rows = coalesce(a.actual_rows, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM batch_manifest m FULL OUTER JOIN a ON m.batch_id = a.batch_id
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start month: rows, rows received over 30 days late, longest delay."""
    return batches.late_arrival_report(tables.loan_records(spark, tables_dir), 30)


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT strftime({_S}, '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', {_S}, CAST(received_at AS DATE)) > 30) AS n_late,
       CAST(max(date_diff('day', {_S}, CAST(received_at AS DATE))) AS INTEGER) AS max_lag_days
FROM loan_records WHERE {_S} IS NOT NULL GROUP BY ALL
"""
