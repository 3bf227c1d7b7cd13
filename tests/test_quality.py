"""Data-quality reports compared with their reference SQL, plus edge cases."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import quality
from loanbook.plans import quality as q
from loanbook.rules import Rules
from tests.conftest import assert_matches_sql

CASES = [
    ("null_counts", q.null_counts, q.NULL_COUNTS_SQL),
    ("numeric_moments", q.numeric_moments, q.NUMERIC_MOMENTS_SQL),
    ("outlier_counts", q.outlier_counts, q.OUTLIER_COUNTS_SQL),
    ("flagged_rows", q.flagged_rows, q.FLAGGED_ROWS_SQL),
    ("validation_report", q.validation_report, q.VALIDATION_REPORT_SQL),
    ("validation_by_batch", q.validation_by_batch, q.VALIDATION_BY_BATCH_SQL),
    ("date_quality_report", q.date_quality_report, q.DATE_QUALITY_REPORT_SQL),
    ("duplicate_loan_rows", q.duplicate_loan_rows, q.DUPLICATE_LOAN_ROWS_SQL),
    ("conflicting_loan_versions", q.conflicting_loan_versions, q.CONFLICTING_LOAN_VERSIONS_SQL),
    ("category_value_profile", q.category_value_profile, q.CATEGORY_VALUE_PROFILE_SQL),
    ("batch_format_dispatch", q.batch_format_dispatch, q.BATCH_FORMAT_DISPATCH_SQL),
    ("batch_row_reconciliation", q.batch_row_reconciliation, q.BATCH_ROW_RECONCILIATION_SQL),
    ("late_arrival_report", q.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tdir, name, fn, sql):
    assert_matches_sql(fn(spark, tdir), tdir, sql, rel=1e-9, abs_=1e-9)


def test_outliers_edge_cases(spark):
    # Nineteen 10s and one 1000: one outlier; nine 10s and one 1000: none.
    df = spark.createDataFrame([(10.0,)] * 19 + [(1000.0,)], "x double")
    assert quality.outlier_counts(df, ("x",)).first().outlier_count == 1
    df = spark.createDataFrame([(10.0,)] * 9 + [(1000.0,)], "x double")
    assert quality.outlier_counts(df, ("x",)).first().outlier_count == 0
    # A constant column flags nothing even when its mean is inexact.
    df = spark.createDataFrame([(0.1,)] * 10001, "x double")
    assert quality.outlier_counts(df, ("x",)).first().outlier_count == 0
    # NULL and NaN are never outliers; a single row has no deviation.
    df = spark.createDataFrame([(None,), (float("nan"),), (5.0,)], "x double")
    assert quality.outlier_counts(df, ("x",)).first().outlier_count == 0


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "loan_id string, customer_id string, loan_amount double")
    rules = Rules(required=("loan_id", "customer_id", "loan_amount"), numeric=("loan_amount",))
    rows = quality.validation_report(df, rules).collect()
    assert {r.check_name for r in rows} == {"total_records", "null_count", "outlier_count"}
    assert all(r.n_rows == 0 and r.validation_status for r in rows)


def test_null_customer_fails_but_negative_amount_does_not(spark):
    df = spark.createDataFrame([("LOAN001", None, -1000.0)], "loan_id string, customer_id string, loan_amount double")
    rules = Rules(required=("loan_id", "customer_id", "loan_amount"), numeric=("loan_amount",))
    rows = quality.validation_report(df, rules).collect()
    assert not rows[0].validation_status
    assert [r.n_rows for r in rows if r.field == "customer_id"] == [1]


def test_missing_field_is_an_error(spark):
    df = spark.createDataFrame([("a",)], "loan_id string")
    with pytest.raises(ValueError):
        quality.null_counts(df, ("loan_id", "customer_id"))


def test_validation_is_two_scans(spark, tdir):
    df = q.validation_report(spark, tdir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") <= 2 or plan.count("FileScan parquet") <= 2
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_conflicting_versions_null_vs_value(spark):
    rows = [
        ("L1", "C1", 1.0, "2024-01-01", 1),
        ("L1", "C1", None, "2024-01-01", 2),
        ("L2", "C2", float("nan"), "2024-01-01", 1),
        ("L2", "C2", float("nan"), "2024-01-02", 2),
    ]
    df = spark.createDataFrame(rows, "loan_id string, customer_id string, loan_amount double, start_date string, t int")
    df = df.withColumn("received_at", F.timestamp_seconds("t"))
    out = {r.loan_id: r.changed_fields for r in quality.conflicting_loan_versions(df, ("customer_id", "loan_amount", "start_date")).collect()}
    assert out == {"L1": ["loan_amount"], "L2": ["start_date"]}
