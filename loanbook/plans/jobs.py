"""Whole batch jobs: the credit job, the report tables and table exports.

The ``(spark, tables_dir)`` functions write their outputs to a fresh folder
inside the cluster's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import quality, reports, scoring
from loanbook.plans import tables
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.sources import files

log = logging.getLogger(__name__)

REPORTS = ("risk_share", "amount_pivot", "monthly_metrics", "correlation_matrix")
SCORED_SCHEMA_DDL = (
    "loan_id string, customer_id string, loan_amount double, interest_rate double, start_date string, "
    "end_date string, payment_frequency string, loan_purpose string, credit_score double, "
    "debt_to_income_ratio double, payment_history_score double, batch_id bigint, received_at timestamp, "
    "credit_score_weighted double, debt_to_income_ratio_weighted double, payment_history_score_weighted double, "
    "loan_amount_weighted double, risk_score double, risk_category string, loan_duration_days int"
)


def write_report_tables(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write the four portfolio analyses of one scored table, each as its own
    Parquet table (replaced on rerun), and return ``(report, n_rows)`` as a
    lazy frame over the written tables."""
    builders = {
        "risk_share": reports.risk_share,
        "amount_pivot": reports.amount_pivot,
        "monthly_metrics": reports.monthly_metrics,
        "correlation_matrix": reports.correlation_matrix,
    }
    spark = scored.sparkSession
    counts = []
    for name in REPORTS:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        files.write_table(builders[name](scored), path)
        counts.append(spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("n_rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_credit_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report_dir: str,
    summary_path: str,
    rules: Rules = DEFAULT_RULES,
    schema=None,
) -> DataFrame:
    """Load, validate, score, save, summarise.

    Refuses overlapping paths before it writes anything.  Reads the input by
    suffix; saves the validation report and the flagged rows beside the other
    reports (a failure only warns); writes the scored table by suffix; reads the saved table back so the
    summary and reports do not recompute the scoring from the input; writes
    the four report tables and the summary record; returns the summary row."""
    files.format_of_path(output_path)
    paths = (input_path, output_path, report_dir, summary_path)
    for i, path in enumerate(paths):
        for other in paths[:i]:
            if files.overlap(spark, path, other):
                raise ValueError(f"{path!r} and {other!r} overlap")
    loans = files.read_loans(spark, input_path, schema=schema)
    files.write_table(quality.validation_report(loans, rules), f"{report_dir.rstrip('/')}/validation_report.parquet")
    report = spark.read.parquet(f"{report_dir.rstrip('/')}/validation_report.parquet").collect()
    quality.log_validation([r.asDict() for r in report], rules.name)
    files.write_table(quality.flagged_rows(loans, rules), f"{report_dir.rstrip('/')}/flagged_rows.parquet")
    scored = scoring.scored_loans(loans, rules)
    files.write_table(scored, output_path, forbid_inside=input_path)
    saved = files.read_loans(spark, output_path, schema=scored.schema)
    write_report_tables(saved, report_dir)
    files.write_summary_record(reports.portfolio_summary(saved), summary_path)
    return files.read_summary_record(spark, summary_path)


# --- named jobs over a folder of tables --------------------------------------


def run_credit_job_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end credit job over the loan table under the ``default``
    rule set and band set of the configuration tables, returning its summary."""
    from loanbook.rules import band_set_from_table, rules_from_table

    bands = band_set_from_table(tables.load(spark, tables_dir, "risk_bands"), "default")
    rules = rules_from_table(tables.load(spark, tables_dir, "rule_sets"), "default", bands)
    work = tables.shared_work_dir(spark, "run_credit_job")
    return run_credit_job(
        spark,
        tables.table_path(tables_dir, "loan_records"),
        f"{work}/scored.parquet",
        f"{work}/reports",
        f"{work}/summary.json",
        rules,
    )


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four analyses of the scored loan table; rows per table."""
    work = tables.shared_work_dir(spark, "report_tables")
    return write_report_tables(scoring.scored_loans(tables.loan_records(spark, tables_dir)), work)


def write_scored_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the scored table as Parquet and return it read back."""
    src = tables.table_path(tables_dir, "loan_records")
    out = f"{tables.shared_work_dir(spark, 'write_scored_parquet')}/scored.parquet"
    files.write_table(scoring.scored_loans(spark.read.parquet(src)), out, forbid_inside=src)
    return spark.read.parquet(out)


def write_scored_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the scored table as CSV with a header and return it read back with
    the scored schema."""
    src = tables.table_path(tables_dir, "loan_records")
    out = f"{tables.shared_work_dir(spark, 'write_scored_csv')}/scored.csv"
    files.write_table(scoring.scored_loans(spark.read.parquet(src)), out, forbid_inside=src)
    return files.read_loans(spark, out, schema=spark.createDataFrame([], SCORED_SCHEMA_DDL).schema)


def export_json_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first 3 loan rows by loan id as JSON lines; return them read back."""
    out = f"{tables.shared_work_dir(spark, 'export_json_sample')}/sample.json"
    files.write_json_sample(tables.loan_records(spark, tables_dir), out, 3)
    return files.read_json_records(spark, out, tables.LOAN_RECORDS_SCHEMA)


def save_summary_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the portfolio summary as one JSON record; return it read back."""
    out = f"{tables.shared_work_dir(spark, 'save_summary_record')}/summary.json"
    files.write_summary_record(reports.portfolio_summary(scoring.scored_loans(tables.loan_records(spark, tables_dir))), out)
    return files.read_summary_record(spark, out)


def scan_loans_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the loan table through the suffix-dispatching reader (Parquet)."""
    return files.read_loans(spark, tables.table_path(tables_dir, "loan_records"))
