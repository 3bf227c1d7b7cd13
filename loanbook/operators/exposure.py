"""Borrower exposure over the current loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import finite, large_money, money, money_sum, readable_date, total_money
from loanbook.operators.reports import worst_band
from loanbook.workspace import checkpoint_base


def customer_exposure(current_scored: DataFrame) -> DataFrame:
    """Per non-NULL borrower: loans, total and largest finite amount, mean
    finite score and worst band.

    All aggregates are algebraic, so each task reduces its rows to one row
    per borrower before the shuffle: the placeholder borrower that holds a
    tenth of all loans arrives at its reducer as one partial per task."""
    amount = finite(F.col("loan_amount"))
    return (
        current_scored.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            money_sum("loan_amount").alias("total_amount"),
            F.max(amount).alias("max_amount"),
            F.avg(finite(F.col("risk_score"))).alias("mean_risk_score"),
            worst_band().alias("worst_band"),
        )
    )


def top_customers_by_exposure(exposure: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` borrowers with the largest total amount (NULL totals last,
    ties by customer id).  ``orderBy().limit()`` runs as a per-partition
    top-k and a merge of k rows per partition; ranks are numbered over those
    k rows only."""
    order = [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()]
    top = exposure.orderBy(*order).limit(k).select("customer_id", "n_loans", "total_amount")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "n_loans", "total_amount"
    )


def exposure_concentration(exposure: DataFrame, top: int = 10) -> DataFrame:
    """How concentrated current lending is across borrowers: one row with the
    number of borrowers with an amount, the total, the Herfindahl-Hirschman
    index (sum of squared shares), and the shares of the largest borrower
    and of the ``top`` largest.  The sums run in one aggregate; the top
    borrowers come from a per-partition top-k."""
    checkpoint_base(exposure.sparkSession)
    # Two aggregates read the per-borrower table; checkpointing it to the
    # shared checkpoint folder computes the loan-level work once.
    funded = exposure.where(F.col("total_amount").isNotNull()).checkpoint(eager=True)
    top_sum = funded.orderBy(F.col("total_amount").desc()).limit(top).agg(F.sum("total_amount")).scalar()
    totals = funded.agg(
        F.count(F.lit(1)).alias("n_customers"),
        money_sum("total_amount").alias("total_amount"),
        F.sum(F.col("total_amount") * F.col("total_amount")).alias("_sq"),
        F.max("total_amount").alias("_max"),
    )
    return totals.select(
        "n_customers",
        "total_amount",
        (F.col("_sq") / (F.col("total_amount") * F.col("total_amount"))).alias("hhi"),
        (F.col("_max") / F.col("total_amount")).alias("largest_share"),
        (top_sum / F.col("total_amount")).alias(f"top{top}_share"),
    )


def loan_stacking(current_loans: DataFrame, manifest: DataFrame, days: int = 30) -> DataFrame:
    """Stacks of two or more loans that a borrower took in quick succession.

    Loans belong together if their start dates are at most ``days`` apart, or if others link them by such
    steps.  ``n_sources`` counts the source systems of their batches, as far as ``manifest`` knows
    them.  Loans without a borrower or a readable start date are left out.

    Loans are first added up per borrower, start date and source, so that the window over a borrower's dates stays small
    even for a borrower with a large part of all loans."""
    loans = current_loans.select("customer_id", readable_date("start_date").alias("start"), "loan_amount", "batch_id")
    loans = loans.where("customer_id IS NOT NULL AND start IS NOT NULL").join(manifest.select("batch_id", "source_system"), "batch_id", "left")
    starts = loans.groupBy("customer_id", "start", "source_system").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("loan_amount")).alias("exact"), F.sum(large_money("loan_amount")).alias("large")
    )
    in_time = Window.partitionBy("customer_id").orderBy("start", "source_system")
    apart = F.date_diff("start", F.lag("start").over(in_time)) > days
    stacked = starts.withColumn("_apart", apart.cast("int")).withColumn("_stack", F.coalesce(F.sum("_apart").over(in_time), F.lit(0)))
    stacks = stacked.groupBy("customer_id", "_stack").agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.sum("n").alias("n_loans"),
        total_money(F.sum("exact"), F.sum("large")).alias("total_amount"),
        F.count_distinct("source_system").alias("n_sources"),
    )
    return stacks.where("n_loans > 1").drop("_stack")
