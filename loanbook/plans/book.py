"""Named reports over the loan book: current versions, change feed, borrower
exposure and repayment outcomes, each with its reference SQL beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import exposure, outcomes, scoring, versions
from loanbook.operators.quality import VALUE_COLUMNS
from loanbook.plans import tables
from loanbook.plans.portfolio import SCORED_LOANS_SQL
from loanbook.plans.sqltext import finite_sql, money_sum_sql, readable_date_sql
from loanbook.sources import upserts
from loanbook.streaming.book import merged_loan_table


def current_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.current_loan_book(tables.loan_records(spark, tables_dir))


def current_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_only(current_book(spark, tables_dir))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.outcome_labels(tables.load(spark, tables_dir, "loan_outcomes"))


def current_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of every loan, values passed through."""
    return current_book(spark, tables_dir)


CURRENT_LOAN_BOOK_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) AS rn FROM loan_records
) WHERE rn = 1
"""

CURRENT_SCORED_SQL = SCORED_LOANS_SQL.replace("FROM loan_records", f"FROM ({CURRENT_LOAN_BOOK_SQL})")


def merge_loan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book after applying the change feed: newest event wins,
    deletes remove loans, redeliveries count once.

    The changes are merged into a stored loan table, which is returned; the
    merge's counts are saved beside it."""
    work = tables.shared_work_dir(spark, "merge_loan_changes")
    changes = tables.load(spark, tables_dir, "loan_changes")
    counts = merge_changes_into_table(spark, tables.loan_records(spark, tables_dir), changes, f"{work}/loans")
    counts.coalesce(1).write.json(f"{work}/merge_counts")
    return merged_loan_table(spark, f"{work}/loans")


_VALUES = ", ".join(VALUE_COLUMNS)
_UPSERT_VALUES = ", ".join(f"CASE WHEN upper(trim(op)) = 'UPSERT' THEN {c} END AS {c}" for c in VALUE_COLUMNS)
MERGE_LOAN_CHANGES_SQL = f"""
WITH ev AS (
  SELECT loan_id, {_VALUES}, received_at AS event_at, 0 AS kind, CAST(NULL AS BIGINT) AS change_id,
         false AS deleted
  FROM loan_records
  UNION ALL
  SELECT loan_id, {_UPSERT_VALUES}, changed_at, 1, change_id, upper(trim(op)) = 'DELETE'
  FROM loan_changes WHERE upper(trim(op)) IN ('UPSERT', 'DELETE')
), w AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_at DESC, kind DESC, change_id DESC NULLS LAST) AS rn
  FROM ev
)
SELECT loan_id, {_VALUES}, event_at AS last_event_at FROM w WHERE rn = 1 AND NOT deleted
"""


def change_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly upserts, deletes, unusable changes and loans touched."""
    return versions.change_activity_by_month(tables.load(spark, tables_dir, "loan_changes"))


CHANGE_ACTIVITY_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM loan_changes)
SELECT strftime(CAST(changed_at AS DATE), '%Y-%m') AS month,
       count(*) FILTER (WHERE upper(trim(op)) = 'UPSERT') AS n_upserts,
       count(*) FILTER (WHERE upper(trim(op)) = 'DELETE') AS n_deletes,
       count(*) FILTER (WHERE op IS NULL OR upper(trim(op)) NOT IN ('UPSERT', 'DELETE')) AS n_ignored,
       count(DISTINCT loan_id) AS n_loans
FROM d GROUP BY ALL
"""


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower: current loans, total and largest amount, mean score and
    worst band."""
    return exposure.customer_exposure(current_scored(spark, tables_dir))


CUSTOMER_EXPOSURE_SQL = f"""
SELECT customer_id, count(*) AS n_loans, {money_sum_sql('loan_amount')} AS total_amount,
       max({finite_sql('loan_amount')}) AS max_amount, avg({finite_sql('risk_score')}) AS mean_risk_score,
       CASE max(CASE risk_category WHEN 'Low Risk' THEN 1 WHEN 'Medium Risk' THEN 2 WHEN 'High Risk' THEN 3 END)
         WHEN 1 THEN 'Low Risk' WHEN 2 THEN 'Medium Risk' WHEN 3 THEN 'High Risk' END AS worst_band
FROM ({CURRENT_SCORED_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def top_customers_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 borrowers with the largest total current amount."""
    return exposure.top_customers_by_exposure(customer_exposure(spark, tables_dir), 100)


TOP_CUSTOMERS_BY_EXPOSURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, n_loans, total_amount
FROM ({CUSTOMER_EXPOSURE_SQL}) ORDER BY total_amount DESC NULLS LAST, customer_id LIMIT 100
"""


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed loan's status at its latest snapshot."""
    return labels(spark, tables_dir)


OUTCOME_LABELS_SQL = """
SELECT loan_id, max(observed_on) AS last_observed_on, arg_max_null(defaulted, observed_on) AS defaulted,
       arg_max_null(days_past_due, observed_on) AS days_past_due, count(DISTINCT observed_on) AS n_observations
FROM loan_outcomes GROUP BY loan_id
"""


def band_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate per risk band."""
    return outcomes.band_default_rates(current_scored(spark, tables_dir), labels(spark, tables_dir))


BAND_DEFAULT_RATES_SQL = f"""
SELECT risk_category, count(*) AS n_loans, count(*) FILTER (WHERE l.defaulted = 1) AS n_defaulted,
       count(*) FILTER (WHERE l.defaulted = 1) / count(*) AS default_rate
FROM ({CURRENT_SCORED_SQL}) c JOIN ({OUTCOME_LABELS_SQL}) l USING (loan_id) GROUP BY risk_category
"""


def vintage_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate per start month."""
    return outcomes.vintage_default_rates(current_book(spark, tables_dir), labels(spark, tables_dir))


VINTAGE_DEFAULT_RATES_SQL = f"""
SELECT strftime({readable_date_sql('c.start_date')}, '%Y-%m') AS month, count(*) AS n_loans,
       count(*) FILTER (WHERE l.defaulted = 1) AS n_defaulted,
       count(*) FILTER (WHERE l.defaulted = 1) / count(*) AS default_rate
FROM ({CURRENT_LOAN_BOOK_SQL}) c JOIN ({OUTCOME_LABELS_SQL}) l USING (loan_id)
WHERE {readable_date_sql('c.start_date')} IS NOT NULL GROUP BY ALL
"""


def score_discrimination_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and Gini of the fixed risk score against observed defaults."""
    return outcomes.score_discrimination_auc(current_scored(spark, tables_dir), labels(spark, tables_dir))


SCORE_DISCRIMINATION_AUC_SQL = f"""
WITH l AS (
  SELECT c.risk_score AS s, o.defaulted AS y
  FROM ({CURRENT_SCORED_SQL}) c JOIN ({OUTCOME_LABELS_SQL}) o USING (loan_id)
  WHERE c.risk_score IS NOT NULL AND NOT isnan(c.risk_score)
), r AS (
  SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS midrank FROM l
), t AS (
  SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg,
         sum(midrank) FILTER (WHERE y = 1) AS rsum FROM r
)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rsum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * (rsum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) - 1 END AS gini
FROM t
"""


def fit_default_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn default-risk weights from observed outcomes; the coefficients are
    saved (Parquet) for scoring and returned read back."""
    from loanbook.operators import model

    path = model_path or f"{tables.shared_work_dir(spark, 'fit_default_model')}/coefficients.parquet"
    train = model.training_rows(current_book(spark, tables_dir), labels(spark, tables_dir))
    model.fit_default_model(train).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_default_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of every current loan from the learned model."""
    from loanbook.operators import model

    coefficients = fit_default_model(spark, tables_dir)
    return model.predict_default_probability(current_book(spark, tables_dir), coefficients)


def default_model_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrimination and calibration of the model on held-out loans."""
    from loanbook.operators import model

    train = model.training_rows(current_book(spark, tables_dir), labels(spark, tables_dir))
    return model.holdout_evaluation(train)


def merge_changes_into_table(spark: SparkSession, loan_rows: DataFrame, changes: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of changes into the loan table at ``table_path`` (created
    from ``loan_rows`` on first use) and report what was done.

    The table keeps one row per loan, tombstones of deleted loans included.
    Rerunning with the same changes leaves the table unchanged.  Returns one
    row: ``n_live_loans``, ``n_tombstones`` and ``n_ignored_changes`` (distinct
    changes whose op is unusable)."""
    if not upserts.exists(spark, table_path):
        upserts.create(versions.record_events(loan_rows), table_path, versions.winning_events)
    upserts.upsert(versions.change_events(changes), table_path, versions.winning_events)
    n_ignored = versions.ignored_changes(changes).agg(F.count(F.lit(1))).scalar()
    return (
        upserts.read(spark, table_path, versions.winning_events)
        .agg(F.count_if(~F.col("deleted")).alias("n_live_loans"), F.count_if(F.col("deleted")).alias("n_tombstones"))
        .withColumn("n_ignored_changes", n_ignored)
    )


def delinquency_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrears (30+ and 90+ days past due) per risk band among labelled
    current loans, to see whether the fixed-weight bands track repayment."""
    return outcomes.delinquency_by_band(current_scored(spark, tables_dir), labels(spark, tables_dir))


DELINQUENCY_BY_BAND_SQL = f"""
SELECT risk_category, count(*) AS n_loans,
       count(*) FILTER (WHERE l.days_past_due >= 30) AS n_dpd_30,
       count(*) FILTER (WHERE l.days_past_due >= 90) AS n_dpd_90,
       count(*) FILTER (WHERE l.days_past_due >= 30) / count(*) AS share_dpd_30,
       count(*) FILTER (WHERE l.days_past_due >= 90) / count(*) AS share_dpd_90,
       avg(l.days_past_due) AS mean_days_past_due
FROM ({CURRENT_SCORED_SQL}) c JOIN ({OUTCOME_LABELS_SQL}) l USING (loan_id) GROUP BY risk_category
"""


def exposure_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrower concentration of current lending: HHI, largest and top-10 shares."""
    return exposure.exposure_concentration(customer_exposure(spark, tables_dir), 10)


EXPOSURE_CONCENTRATION_SQL = f"""
WITH e AS (SELECT * FROM ({CUSTOMER_EXPOSURE_SQL}) WHERE total_amount IS NOT NULL)
SELECT count(*) AS n_customers, CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_amount,
       sum(total_amount * total_amount) / (sum(total_amount) * sum(total_amount)) AS hhi,
       max(total_amount) / sum(total_amount) AS largest_share,
       (SELECT sum(total_amount) FROM (SELECT total_amount FROM e ORDER BY total_amount DESC LIMIT 10))
         / sum(total_amount) AS top10_share
FROM e
"""
