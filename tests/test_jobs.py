"""Readers, writers and the whole credit job."""

import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators import reports, scoring
from loanbook.plans import jobs, portfolio, tables
from loanbook.rules import Rules

REDUCED = Rules(
    name="reduced",
    required=("loan_id", "customer_id", "loan_amount"),
    numeric=("loan_amount", "interest_rate"),
    weights=(("credit_score", -0.4), ("debt_to_income_ratio", 0.3)),
)


def _three_rows_csv(spark, path):
    rows = [
        ("LOAN001", "CUST001", 10000.0, 5.0, "2023-01-01", "2024-01-01", 700, 0.3),
        ("LOAN002", "CUST002", 20000.0, 7.0, "2023-02-01", "2024-02-01", 650, 0.4),
        ("LOAN003", "CUST003", 15000.0, 6.0, "2023-03-01", "2024-03-01", 800, 0.2),
    ]
    schema = (
        "loan_id string, customer_id string, loan_amount double, interest_rate double, start_date string, "
        "end_date string, credit_score bigint, debt_to_income_ratio double"
    )
    df = spark.createDataFrame(rows, schema).withColumn("loan_purpose", F.lit("BUSINESS"))
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def test_credit_job_on_three_rows(spark, tmp_path):
    src = str(tmp_path / "loans.csv")
    _three_rows_csv(spark, src)
    summary = jobs.run_credit_job(
        spark, src, str(tmp_path / "scored.parquet"), str(tmp_path / "reports"), str(tmp_path / "summary.json"), REDUCED
    ).first()
    assert summary.total_loans == 3
    assert dict(summary.risk_distribution) == {"Low Risk": 3}
    assert summary.total_loan_value == 45000.0
    assert abs(summary.avg_loan_duration - 365.333333) < 1e-6
    scored = spark.read.parquet(str(tmp_path / "scored.parquet")).orderBy("loan_id").collect()
    assert [round(r.risk_score, 2) for r in scored] == [-279.91, -259.88, -319.94]
    assert [r.loan_duration_days for r in scored] == [365, 365, 366]
    assert sorted(os.listdir(tmp_path / "reports")) == sorted(f"{n}.parquet" for n in (*jobs.REPORTS, "validation_report", "flagged_rows"))
    with pytest.raises(ValueError):
        jobs.run_credit_job(spark, src, src + "/x.parquet", str(tmp_path / "r"), str(tmp_path / "s.json"), REDUCED)


def test_failed_validation_still_scores(spark, tmp_path):
    src = str(tmp_path / "nulls.parquet")
    spark.createDataFrame(
        [("L1", None, None, "2023-01-01", "2023-06-01", 5.0, "MONTHLY", "EDUCATION", 700.0, 0.3, 80.0)],
        "loan_id string, customer_id string, loan_amount double, start_date string, end_date string, "
        "interest_rate double, payment_frequency string, loan_purpose string, credit_score double, "
        "debt_to_income_ratio double, payment_history_score double",
    ).write.parquet(src)
    out = jobs.run_credit_job(spark, src, str(tmp_path / "o.parquet"), str(tmp_path / "r"), str(tmp_path / "s.json")).first()
    assert out.total_loans == 1 and dict(out.risk_distribution) == {"High Risk": 1}


def test_scored_parquet_and_csv_round_trip(spark, tdir):
    want = portfolio.scored_loans(spark, tdir)
    got_parquet = jobs.write_scored_parquet(spark, tdir)
    assert got_parquet.dtypes == want.dtypes and got_parquet.count() == want.count()
    assert got_parquet.exceptAll(want).count() == 0
    got_csv = jobs.write_scored_csv(spark, tdir)
    assert [f.dataType for f in got_csv.schema] == [f.dataType for f in want.schema]
    assert got_csv.count() == want.count()
    # CSV can't tell an empty text from a missing one.
    want_csv = want.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in want.dtypes])
    assert got_csv.exceptAll(want_csv).count() == 0


def test_json_sample(spark, tdir):
    got = jobs.export_json_sample(spark, tdir).collect()
    want = tables.loan_records(spark, tdir).orderBy("loan_id", "received_at").limit(3).collect()
    assert list(map(repr, got)) == list(map(repr, want))


def test_summary_record_round_trip(spark, tdir):
    got = jobs.save_summary_record(spark, tdir).first()
    want = portfolio.portfolio_summary(spark, tdir).first()
    assert got.total_loans == want.total_loans and dict(got.risk_distribution) == dict(want.risk_distribution)
    assert abs(got.total_loan_value - want.total_loan_value) <= 1e-6 * abs(want.total_loan_value)


def test_report_tables(spark, tdir):
    got = {r.report: r.n_rows for r in jobs.report_tables(spark, tdir).collect()}
    scored = scoring.scored_loans(tables.loan_records(spark, tdir))
    assert got == {
        "risk_share": reports.risk_share(scored).count(),
        "amount_pivot": reports.amount_pivot(scored).count(),
        "monthly_metrics": reports.monthly_metrics(scored).count(),
        "correlation_matrix": 36,
    }


def test_empty_summary_has_one_row(spark):
    df = spark.createDataFrame([], "loan_amount double, risk_category string, loan_duration_days int")
    rows = reports.portfolio_summary(df).collect()
    assert len(rows) == 1 and rows[0].total_loans == 0 and rows[0].total_loan_value is None
    assert dict(rows[0].risk_distribution) == {}


def test_credit_job_on_tables_matches_summary(spark, tdir):
    got = jobs.run_credit_job_on(spark, tdir).first()
    want = portfolio.portfolio_summary(spark, tdir).first()
    assert got.total_loans == want.total_loans
    assert dict(got.risk_distribution) == dict(want.risk_distribution)
    assert abs(got.avg_loan_duration - want.avg_loan_duration) < 1e-9


def test_default_rules_table_matches_constants(spark, tdir):
    from loanbook.rules import DEFAULT_RULES, band_set_from_table, rules_from_table

    bands = band_set_from_table(tables.load(spark, tdir, "risk_bands"), "default")
    rules = rules_from_table(tables.load(spark, tdir, "rule_sets"), "default", bands)
    assert rules.required == DEFAULT_RULES.required and rules.numeric == DEFAULT_RULES.numeric
    assert rules.weights == DEFAULT_RULES.weights and bands.bands == DEFAULT_RULES.bands.bands


def test_report_tables_rerun_replaces(spark, tdir, tmp_path):
    scored = scoring.scored_loans(tables.loan_records(spark, tdir))
    out = str(tmp_path / "reports")
    first = {r.report: r.n_rows for r in jobs.write_report_tables(scored, out).collect()}
    second = {r.report: r.n_rows for r in jobs.write_report_tables(scored, out).collect()}
    assert first == second and first["correlation_matrix"] == 36
