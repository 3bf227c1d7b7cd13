"""The credit job by delivery month, with results that are kept per month.

All months run as one job: rows are checked against the moments of their own
month, scored and saved, and the months' records come from the saved rows.
A results folder holds the tables ``scored`` and ``flagged``, in which each run adds files of its own,
and ``runs`` with one record per month and run.  A record is written last and names its run, so
a month's results change at once and completely, other months stay, and a job
that is stopped changes nothing.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import large_money, money, month_label, total_money
from loanbook.operators import quality, scoring
from loanbook.operators.batches import utc_date
from loanbook.plans import tables
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.sources import upserts

log = logging.getLogger(__name__)


def checked_by_month(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scored rows with ``run_month`` and ``violations``; each month's outliers follow from its own rows."""
    rows = loans.withColumn("run_month", month_label(utc_date(F.col("received_at"))))
    moments = rows.groupBy("run_month").agg(F.struct(F.lit(0).alias("_"), *quality.moment_columns(rules.numeric)).alias(quality.MOMENTS_COL))
    # One row per calendar month, however many loans there are.
    checked = rows.join(F.broadcast(moments), "run_month").withColumn("violations", quality.violations_expr(rules))
    return scoring.scored_loans(checked.drop(quality.MOMENTS_COL), rules)


def month_records(checked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One record per month: validation result, flagged rows and portfolio summary."""
    found = {f"null:{f}": f"_n{i}" for i, f in enumerate(rules.required)} | {f"outlier:{f}": f"_o{i}" for i, f in enumerate(rules.numeric)}
    per_band = checked.groupBy("run_month", "risk_category").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.size("violations") > 0).alias("_flagged"),
        F.sum("loan_duration_days").alias("_days"),
        F.count("loan_duration_days").alias("_dated"),
        F.sum(money("loan_amount")).alias("_exact"),
        F.sum(large_money("loan_amount")).alias("_large"),
        *(F.count_if(F.array_contains("violations", label)).alias(c) for label, c in found.items()),
    )

    def counts(kind: str, fields: tuple[str, ...]):
        entries = [x for f in fields for x in (F.lit(f), F.sum(found[f"{kind}:{f}"]))]
        return F.create_map(*entries) if entries else F.create_map().cast("map<string,bigint>")

    nulls = sum((F.sum(found[f"null:{f}"]) for f in rules.required), F.lit(0))
    return per_band.groupBy("run_month").agg(
        F.sum("_rows").alias("total_records"),
        (nulls == 0).alias("validation_status"),
        counts("null", rules.required).alias("null_counts"),
        counts("outlier", rules.numeric).alias("outliers"),
        F.sum("_flagged").alias("n_flagged"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("risk_category", "_rows")))).alias("risk_distribution"),
        F.try_divide(F.sum("_days"), F.sum("_dated")).alias("avg_loan_duration"),
        total_money(F.sum("_exact"), F.sum("_large")).alias("total_loan_value"),
    )


def _newest_run(records: DataFrame) -> DataFrame:
    newest = Window.partitionBy("run_month").orderBy(F.col("run").desc())
    return records.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def run_months(loans: DataFrame, results: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the credit job for every delivery month in ``loans`` and save what it finds in the folder ``results``.

    To run one month again, pass its rows alone.  Months that fail validation are logged as a warning; their rows are scored and saved all the same.
    Returns the current records of all months in the folder."""
    spark, folder = loans.sparkSession, results.rstrip("/")
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    scored_path = f"{folder}/scored/run={run}"
    checked = checked_by_month(loans, rules)
    checked.write.partitionBy("run_month").parquet(scored_path)
    saved = spark.read.schema(checked.schema).parquet(scored_path)
    saved.where(F.size("violations") > 0).select("loan_id", "batch_id", "received_at", "violations", "run_month").write.parquet(f"{folder}/flagged/run={run}")
    records = month_records(saved, rules).withColumn("run", F.lit(run))
    upserts.upsert(records, f"{folder}/runs", _newest_run)
    current = upserts.read(spark, f"{folder}/runs", _newest_run)
    for row in current.where((F.col("run") == run) & ~F.col("validation_status")).select("run_month", "null_counts").toLocalIterator():
        log.warning("month %s failed validation: %s", row.run_month, row.null_counts)
    return current.drop("run")


def month_results(spark: SparkSession, results: str, name: str) -> DataFrame:
    """The current ``scored`` or ``flagged`` rows of all months in a results folder."""
    folder = results.rstrip("/")
    current = upserts.read(spark, f"{folder}/runs", _newest_run).select("run_month", "run")
    rows = spark.read.parquet(f"{folder}/{name}")
    return rows.join(F.broadcast(current), ["run_month", "run"], "left_semi").drop("run")


def monthly_credit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit job's record for every month of deliveries."""
    return run_months(tables.loan_records(spark, tables_dir), tables.shared_work_dir(spark, "monthly_credit_runs"))
