"""Hand-computed edge cases of scoring, dates, correlation, merging and ids."""

import math

from pyspark.sql import functions as F

from loanbook.functions import readable_date
from loanbook.operators import reports, scoring, testcopies, versions
from loanbook.plans import book, tables
from loanbook.rules import BandSet, Rules


def test_band_edges_inclusive_and_nan_high(spark):
    df = spark.createDataFrame([(30.0,), (30.01,), (70.0,), (70.01,), (float("nan"),), (None,)], "s double")
    got = [r.b for r in df.select(scoring.band_expr(F.col("s")).alias("b")).collect()]
    assert got == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk", "High Risk"]


def test_band_set_from_edges(spark):
    five = BandSet("five_step", (("A", 0.0), ("B", 300.0), ("C", 600.0), ("D", 1200.0), ("E", None)))
    df = spark.createDataFrame([(-1.0,), (0.0,), (300.5,), (5000.0,)], "s double")
    assert [r.b for r in df.select(scoring.band_expr(F.col("s"), five).alias("b")).collect()] == ["A", "A", "C", "E"]


def test_score_null_and_nan(spark):
    rules = Rules(weights=(("a", 1.0), ("b", 2.0)))
    df = spark.createDataFrame([(1.0, None), (float("nan"), 1.0), (1.0, 2.0)], "a double, b double")
    got = [r.risk_score for r in scoring.score_only(df, rules).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2] == 5.0


def test_readable_dates(spark):
    texts = ["2023-01-15", " 2023-01-15 ", "2023-01-15 00:00:00", "2023-02-30", "15/01/2023", "", "n/a", "oops",
             "2023-1-5", "2023-01-15 25:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(readable_date("t").alias("d")).collect()]
    import datetime

    d = datetime.date(2023, 1, 15)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_duration_signed_and_null(spark):
    df = spark.createDataFrame([("2024-01-01", "2023-12-31"), ("oops", "2024-01-01"), ("2023-01-01", "2024-01-01")],
                               "start_date string, end_date string")
    got = [r.d for r in df.select(scoring.duration_expr().alias("d")).collect()]
    assert got == [-1, None, 365]


def test_correlation_pairwise_fixture(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 7.0), (None, 9.0), (5.0, None)]
    df = spark.createDataFrame(rows, "loan_amount double, interest_rate double")
    out = {(r.field_x, r.field_y): r.correlation for r in reports.correlation_matrix(df, ("loan_amount", "interest_rate")).collect()}
    assert abs(out[("loan_amount", "interest_rate")] - 0.777714) < 1e-6
    assert out[("interest_rate", "loan_amount")] == out[("loan_amount", "interest_rate")]
    assert out[("loan_amount", "loan_amount")] == 1.0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(50)], "loan_amount double, interest_rate double")
    out = {(r.field_x, r.field_y): r.correlation for r in reports.correlation_matrix(df, ("loan_amount", "interest_rate")).collect()}
    assert out[("loan_amount", "interest_rate")] is None and out[("loan_amount", "loan_amount")] is None
    assert out[("interest_rate", "interest_rate")] == 1.0


def test_monthly_all_null_amounts_total_zero(spark):
    df = spark.createDataFrame(
        [("2023-01-05", None, 1.0, 10), ("2023-01-09", float("nan"), None, None), (None, 5.0, 1.0, 3)],
        "start_date string, loan_amount double, risk_score double, loan_duration_days int",
    )
    out = reports.monthly_metrics(df).collect()
    assert len(out) == 1 and out[0].month == "2023-01" and out[0].total_loan_amount == 0.0


def test_merge_ties_and_deletes(spark):
    # Made-up loans and changes for the test.
    recs = spark.createDataFrame(
        [("L1", "C1", 1.0, 10), ("L2", "C2", 2.0, 10), ("L3", "C3", 3.0, 10)],
        "loan_id string, customer_id string, loan_amount double, t int",
    ).withColumn("received_at", F.timestamp_seconds("t")).drop("t")
    for c in ("interest_rate", "credit_score", "debt_to_income_ratio", "payment_history_score"):
        recs = recs.withColumn(c, F.lit(None).cast("double"))
    for c in ("start_date", "end_date", "payment_frequency", "loan_purpose"):
        recs = recs.withColumn(c, F.lit(None).cast("string"))
    changes = spark.createDataFrame(
        [
            (1, "L1", " upsert", 10, "C9", 9.0),  # same time as the record: the change wins
            (2, "L2", "DELETE", 20, None, None),
            (3, "L2", "UPSERT", 15, "C8", 8.0),  # older than the delete: ignored by order
            (4, "L4", "UPSERT", 5, "C4", 4.0),  # unknown loan: added
            (5, "L5", "DELETE", 5, None, None),  # unknown loan: nothing
            (6, "L3", "bogus", 99, "C7", 7.0),  # unusable op
            (6, "L3", "bogus", 99, "C7", 7.0),  # redelivered copy
        ],
        "change_id long, loan_id string, op string, t int, customer_id string, loan_amount double",
    ).withColumn("changed_at", F.timestamp_seconds("t")).drop("t")
    for c in ("interest_rate", "credit_score", "debt_to_income_ratio", "payment_history_score"):
        changes = changes.withColumn(c, F.lit(None).cast("double"))
    for c in ("start_date", "end_date", "payment_frequency", "loan_purpose"):
        changes = changes.withColumn(c, F.lit(None).cast("string"))
    out = {r.loan_id: (r.customer_id, r.loan_amount) for r in versions.merge_loan_changes(recs, changes).collect()}
    assert out == {"L1": ("C9", 9.0), "L3": ("C3", 3.0), "L4": ("C4", 4.0)}
    assert versions.ignored_changes(changes).count() == 1


def test_merge_job_rerun_is_idempotent(spark, tdir, tmp_path):
    recs = tables.loan_records(spark, tdir)
    changes = tables.load(spark, tdir, "loan_changes")
    root = str(tmp_path / "loan_table")
    first = book.merge_changes_into_table(spark, recs, changes, root).first()
    live1 = sorted(map(repr, book.merged_loan_table(spark, root).collect()))
    second = book.merge_changes_into_table(spark, recs, changes, root).first()
    live2 = sorted(map(repr, book.merged_loan_table(spark, root).collect()))
    assert live1 == live2 and first == second
    one = changes.where(changes.loan_id == changes.select("loan_id").first()[0])
    assert book.merge_changes_into_table(spark, recs, one, root).first().n_live_loans == first.n_live_loans
    assert sorted(map(repr, book.merged_loan_table(spark, root).collect())) == live1
    want = sorted(map(repr, book.merge_loan_changes(spark, tdir).collect()))
    assert live1 == want
