"""The loan book through time, against reference SQL and plain recomputation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanbook.operators import drift, history, repayments
from loanbook.plans import book, monthly, portfolio, quality, tables
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir


def test_aligned_blocks_cover_a_span_once(spark):
    spans = [(a, b) for a in (24_240, 24_241, 24_255) for b in (24_241, 24_242, 24_256, 24_300, 40_000) if a < b]
    rows = spark.createDataFrame(spans, "a int, b int").withColumn("blocks", history.aligned_blocks(F.col("a"), F.col("b"))).collect()
    for a, b, blocks in rows:
        assert sorted(m for k, n in blocks for m in range(n << k, n + 1 << k)) == list(range(a, b))
        assert len(blocks) <= 2 * history.BLOCK_LEVELS + (b - a >> history.BLOCK_LEVELS) + 1


@pytest.mark.parametrize("ranges", [3, 40])
def test_drift_equals_a_plain_comparison(spark, tdir, ranges):
    from loanbook.operators import scoring

    scored = scoring.score_only(tables.loan_records(spark, tdir))
    found = {(r.field, r.month): tuple(r)[2:] for r in drift.field_drift_by_month(scored, ranges=ranges).collect()}
    data = scored.select(F.date_format("received_at", "yyyy-MM").alias("month"), *drift.DRIFT_FIELDS).toPandas()
    want = {}
    for field in drift.DRIFT_FIELDS:
        before = None
        for month, values in data[["month", field]].dropna().groupby("month")[field]:
            now = np.sort(values.to_numpy())
            at = np.concatenate([now, before[1]]) if before else now
            share = lambda x: np.searchsorted(x, at, "right") / len(x)
            want[field, month] = len(now), before and before[0], float(np.abs(share(now) - share(before[1])).max()) if before else None
            before = month, now
    assert found.keys() == want.keys()
    for key, (n, previous, distance) in want.items():
        assert found[key][:2] == (n, previous) and (distance is None) == (found[key][2] is None)
        assert distance is None or math.isclose(found[key][2], distance, abs_tol=1e-12)


def test_drift_counts_few_values_one_by_one(spark, monkeypatch):
    draw, counted, inside = np.random.default_rng(3), [], drift._values_inside
    months = {month: draw.normal(shift, 1, 20_000) for month, shift in (("2024-01", 0), ("2024-02", 0), ("2024-03", 0.1))}
    rows = spark.createDataFrame([(f"{month}-05", float(v)) for month, values in months.items() for v in values], "received_at string, x double")
    monkeypatch.setattr(drift, "_values_inside", lambda *given: counted.append(inside(*given)) or counted[0])
    found = {r.month: r.distance for r in drift.field_drift_by_month(rows.withColumn("received_at", F.to_timestamp("received_at")), ["x"]).collect()}
    for before, month in (("2024-01", "2024-02"), ("2024-02", "2024-03")):
        at = np.concatenate([months[before], months[month]])
        share = lambda m: np.searchsorted(np.sort(months[m]), at, "right") / 20_000
        assert math.isclose(found[month], np.abs(share(month) - share(before)).max(), abs_tol=1e-12)
    assert 0 < counted[0].count() < 4_000


@pytest.mark.parametrize("ranges", [2, 2_000])
def test_drift_of_repeated_signed_zero_and_infinite_values(spark, ranges):
    months = {"2024-01": [0.0, -0.0, 1.0, math.inf, None], "2024-02": [-0.0, 0.0, 1.0, math.inf, math.nan], "2024-04": [-math.inf, 0.0, 0.0, 2.0]}
    rows = spark.createDataFrame([(f"{month}-05", v, None) for month, values in months.items() for v in values], "received_at string, x double, empty double")
    found = drift.field_drift_by_month(rows.withColumn("received_at", F.to_timestamp("received_at")), ["x", "empty"], ranges)
    assert sorted(map(tuple, found.collect())) == [("x", "2024-01", 4, None, None), ("x", "2024-02", 4, "2024-01", 0.0), ("x", "2024-04", 4, "2024-02", 0.25)]


def test_instalments_repay_each_loan(spark):
    loans = [
        ("m", 1200.0, 12.0, "2023-01-31", "2023-12-31", "monthly "),
        ("w", 520.0, 0.0, "2023-01-01", "2023-03-05", "WEEKLY"),
        ("b", 999.99, 7.5, "2023-02-28", "2024-02-28", "BiWeekly"),
        ("short", 100.0, 5.0, "2023-01-31", "2023-02-27", "MONTHLY"),
        ("yearly", 100.0, 5.0, "2023-01-01", "2024-01-01", "YEARLY"),
        ("none", 100.0, 5.0, None, "2024-01-01", "WEEKLY"),
        ("negative", -1.0, 5.0, "2023-01-01", "2024-01-01", "WEEKLY"),
        ("endless", math.inf, 5.0, "2023-01-01", "2024-01-01", "WEEKLY"),
        ("nan", 5.0, math.nan, "2023-01-01", "2024-01-01", "WEEKLY"),
    ]
    terms = repayments.repayment_terms(spark.createDataFrame(loans, "loan_id string, loan_amount double, interest_rate double, start_date string, end_date string, payment_frequency string"))
    found: dict[str, list] = {}
    for r in repayments.instalments(terms).orderBy("instalment").collect():
        found.setdefault(r.loan_id, []).append(r)
    assert {k: len(v) for k, v in found.items()} == {"m": 11, "w": 9, "b": 26}
    assert [r.due_on.isoformat() for r in found["m"]][:3] == ["2023-02-28", "2023-03-31", "2023-04-30"] and found["w"][0].due_on == dt.date(2023, 1, 8)
    for loan, amount, rate, *_ in loans[:3]:
        owed = amount
        for r in found[loan]:
            assert math.isclose(r.interest, owed * rate / 100 / {"m": 12, "w": 52, "b": 26}[loan], abs_tol=1e-9)
            owed -= r.due - r.interest
        assert abs(owed) < 1e-8 and len({r.due for r in found[loan]}) == 1
    assert dict(map(tuple, repayments.loans_left_out(terms).collect())) == {"frequency": 1, "no instalment": 2, "amount": 2, "rate": 1}
    totals = {r.month: r for r in repayments.scheduled_repayments_by_month(terms).collect()}
    assert totals["2023-02"].n_instalments == 1 + 4 and math.isclose(totals["2023-12"].total_due, found["m"][0].due + 2 * found["b"][0].due)


def test_monthly_runs(spark, tdir, tmp_path):
    loans, results = tables.loan_records(spark, tdir), str(tmp_path / "results")
    month = F.date_format("received_at", "yyyy-MM")
    records = {r.run_month: r for r in monthly.run_months(loans, results).collect()}
    assert sum(r.total_records for r in records.values()) == loans.count()
    for name in sorted(records)[::20]:
        of_month = loans.where(month == name)
        report = {(r.check_name, r.field): r for r in quality.quality.validation_report(of_month).collect()}
        record = records[name]
        assert record.null_counts == {f: r.n_rows for (check, f), r in report.items() if check == "null_count"}
        assert record.outliers == {f: r.n_rows for (check, f), r in report.items() if check == "outlier_count"}
        assert record.validation_status == report["total_records", None].validation_status
        summary = portfolio.reports.portfolio_summary(portfolio.scoring.scored_loans(of_month)).first()
        assert (record.risk_distribution, record.total_loan_value, record.avg_loan_duration) == (summary.risk_distribution, summary.total_loan_value, summary.avg_loan_duration)
        flagged = quality.quality.flagged_rows(of_month)
        saved = monthly.month_results(spark, results, "flagged").where(F.col("run_month") == name)
        assert record.n_flagged == flagged.count()
        assert_same_rows(rows_of_spark(saved, flagged.columns), rows_of_spark(flagged))
    assert monthly.month_results(spark, results, "scored").count() == loans.count()


def test_running_a_month_again_replaces_that_month_only(spark, tmp_path):
    loans, results = tables.loan_records(spark, tables_dir("sf0.001")), str(tmp_path / "results")
    before = {r.run_month: r for r in monthly.run_months(loans, results).collect()}
    changed = sorted(before)[3]
    kept = loans.where((F.date_format("received_at", "yyyy-MM") == changed) & F.col("loan_amount").between(0, 20_000)).limit(5)
    kept = kept.fillna("x").fillna(1.0)
    after = {r.run_month: r for r in monthly.run_months(kept, results).collect()}
    assert after[changed].total_records == 5 and after[changed].validation_status
    assert {m: r for m, r in after.items() if m != changed} == {m: r for m, r in before.items() if m != changed}
    rows = monthly.month_results(spark, results, "scored").groupBy("run_month").count().collect()
    assert {r.run_month: r["count"] for r in rows} == {m: r.total_records for m, r in after.items()}
    assert monthly.month_results(spark, results, "flagged").where(F.col("run_month") == changed).count() == after[changed].n_flagged == 0
