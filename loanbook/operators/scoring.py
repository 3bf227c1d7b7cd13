"""Scoring: weighted features, raw weighted risk score, risk band, duration.

Scoring is a pure projection: it adds columns to every row and never
shuffles, so Catalyst collapses it into the scan's whole-stage codegen span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import readable_date
from loanbook.rules import DEFAULT_BANDS, DEFAULT_RULES, BandSet, Rules


def weighted_name(field: str) -> str:
    return f"{field}_weighted"


def risk_score_expr(weights) -> Column:
    """Raw weighted sum of the weight fields, added left to right in rule
    order with no scaling, intercept or clamp.  NULL if any input is NULL;
    NaN propagates when no input is NULL."""
    terms = [F.col(f).cast("double") * F.lit(float(w)) for f, w in weights]
    if not terms:
        return F.lit(None).cast("double")
    return reduce(lambda a, b: a + b, terms)


def band_expr(score: Column, bands: BandSet = DEFAULT_BANDS) -> Column:
    """Label of the first band whose inclusive upper edge is at least the
    score; NULL and NaN scores (and scores above all edges) take the
    open-ended band."""
    expr = None
    for label, upper in bands.bands:
        if upper is None:
            continue
        cond = score <= F.lit(float(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(bands.fallback)
    return fallback if expr is None else expr.otherwise(fallback)


def band_rank_expr(band: Column, bands: BandSet = DEFAULT_BANDS) -> Column:
    """1-based position of a band label within its band set (NULL if unknown)."""
    expr = None
    for i, label in enumerate(bands.labels, start=1):
        cond = band == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def duration_expr(start: str = "start_date", end: str = "end_date") -> Column:
    """Signed days from start to end; NULL unless both texts are readable dates."""
    return F.datediff(readable_date(end), readable_date(start)).cast("int")


def with_weighted_features(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``<field>_weighted`` = value x weight for each configured weight."""
    return df.withColumns({weighted_name(f): F.col(f).cast("double") * F.lit(float(w)) for f, w in rules.weights})


def scored_loans(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every input row and column, plus the weighted features, ``risk_score``,
    ``risk_category`` and ``loan_duration_days``.

    Existing derived columns are replaced, so scoring a scored table is
    idempotent."""
    score = risk_score_expr(rules.weights)
    out = with_weighted_features(df, rules)
    out = out.withColumn("risk_score", score)
    return out.withColumns(
        {
            "risk_category": band_expr(F.col("risk_score"), rules.bands),
            "loan_duration_days": duration_expr(),
        }
    )


def score_only(df: DataFrame, rules: Rules = DEFAULT_RULES, band_col: str = "risk_category") -> DataFrame:
    """Add just ``risk_score`` and the band, for reports that need no other
    derived column (keeps the projection narrow)."""
    return df.withColumn("risk_score", risk_score_expr(rules.weights)).withColumn(
        band_col, band_expr(F.col("risk_score"), rules.bands)
    )
