"""Approximate aggregates with stated error bounds.

Each one is a mergeable sketch (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, a frequent-items sketch for large borrowers), so
tasks summarise their rows and only the small sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import is_finite

SCORE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx's accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 0.005 keeps a 2% error bound
# well beyond four standard deviations.
DISTINCT_RSD = 0.005
# Borrowers that a frequent-items sketch keeps.
TRACKED_ITEMS = 10_000


def approx_distinct_customers(loan_rows: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL borrowers and the exact row count."""
    return loan_rows.agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_score_quantiles(scored: DataFrame, probs=SCORE_QUANTILES) -> DataFrame:
    """One row per probability: a finite risk score within rank error
    ``n / 10000`` of that quantile (NULL when there is no finite score)."""
    q = scored.where(is_finite("risk_score")).agg(
        F.percentile_approx("risk_score", list(probs), QUANTILE_ACCURACY).alias("v")
    )
    entries = [
        F.struct(F.lit(float(p)).alias("q"), F.col("v").getItem(i).alias("score")) for i, p in enumerate(probs)
    ]
    return q.select(F.inline(F.array(*entries)))


def approx_amount_quantiles_by_purpose(loan_rows: DataFrame) -> DataFrame:
    """Per non-NULL purpose: finite amounts, approximate median and 90th
    percentile (rank error at most n / 10000)."""
    kept = loan_rows.where(F.col("loan_purpose").isNotNull() & is_finite("loan_amount"))
    return kept.groupBy("loan_purpose").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("loan_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    ).select("loan_purpose", "n_rows", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p90_amount"))


def customer_heavy_hitters(loan_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Borrowers holding at least ``min_share`` of all rows, with estimated
    counts and shares.

    Each task keeps a frequent-items sketch of at most ``TRACKED_ITEMS``
    borrowers, and only these sketches are shuffled.  A count is never too
    low, and too high by at most 3.5 / ``TRACKED_ITEMS`` of all rows, so no borrower
    is missed and none far below the limit is listed."""
    most = math.ceil(1 / min_share) + 10  # so many can reach the limit, by their true or estimated counts
    items = F.expr(f"approx_top_k(customer_id, {most}, {TRACKED_ITEMS}) FILTER (WHERE customer_id IS NOT NULL)")
    found = loan_rows.agg(items.alias("items"), F.count(F.lit(1)).alias("n")).select("n", F.inline("items"))
    return found.where(F.col("count") >= F.col("n") * F.lit(min_share)).select(
        F.col("item").alias("customer_id"), F.col("count").alias("approx_rows"), (F.col("count") / F.col("n")).alias("share")
    )
