"""Reproducible test copies of a loan table.

Random decisions use :func:`loanbook.functions.keyed_uniform`, a hash of a
seed, a draw name and row values, so they never depend on partitioning, task
order or retries: reruns on any cluster layout give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import clamp, keyed_uniform, round_half_even

# Precision (decimals) and valid range of each numeric loan field.
FIELD_DOMAINS = (
    ("loan_amount", 2, None, None),
    ("interest_rate", 2, 1.0, 15.0),
    ("credit_score", 0, 300.0, 850.0),
    ("debt_to_income_ratio", 3, 0.0, 1.0),
    ("payment_history_score", 0, 0.0, 100.0),
)


def round_clip(df: DataFrame, domains=FIELD_DOMAINS) -> DataFrame:
    """Round each numeric field half-to-even to its precision, then clamp it to
    its range; NULL and NaN are kept."""
    out = {}
    for field, decimals, lo, hi in domains:
        x = round_half_even(F.col(field), decimals)
        out[field] = x if lo is None else clamp(x, lo, hi)
    return df.withColumns(out)


def inject_nulls(df: DataFrame, column: str = "credit_score", p: float = 0.02, seed: int = 42) -> DataFrame:
    """Blank ``column`` in each row with probability ``p``, decided by the
    row's own values so identical rows get the same decision."""
    u = keyed_uniform(seed, f"null:{column}", *df.columns)
    return df.withColumn(column, F.when(u >= F.lit(p), F.col(column)))


def inject_outliers(
    df: DataFrame, column: str = "loan_amount", p: float = 0.01, factor: float = 5.0, seed: int = 42
) -> DataFrame:
    """Multiply ``column`` by ``factor`` in each row with probability ``p``."""
    u = keyed_uniform(seed, f"outlier:{column}", *df.columns)
    return df.withColumn(column, F.when(u < F.lit(p), F.col(column) * F.lit(float(factor))).otherwise(F.col(column)))
