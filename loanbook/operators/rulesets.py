"""Compare rule sets and band sets over the same loan rows.

Rule and band sets are small configuration tables; they become column
expressions.  Each loan row then carries one ``(set, band)`` entry per set,
and a single aggregate (combined map-side) counts all sets in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import money_sum
from loanbook.operators import quality
from loanbook.operators.scoring import band_expr, risk_score_expr
from loanbook.rules import DEFAULT_BANDS, DEFAULT_RULES, BandSet, Rules


def _per_set_counts(df: DataFrame, entries: list, set_col: str, label_col: str) -> DataFrame:
    exploded = df.select(F.inline(F.array(*entries)))
    return exploded.groupBy(set_col, label_col).agg(
        F.count(F.lit(1)).alias("n_rows"), money_sum("amount").alias("total_loan_value")
    )


def score_all_rule_sets(loan_rows: DataFrame, rule_sets: list, bands: BandSet = DEFAULT_BANDS) -> DataFrame:
    """Rows and amount per band under each rule set's weights (sets without
    weights are skipped), all banded with the same band set."""
    amount = F.col("loan_amount")
    entries = [
        F.struct(
            F.lit(r.name).alias("rule_set"),
            band_expr(risk_score_expr(r.weights), bands).alias("risk_category"),
            amount.alias("amount"),
        )
        for r in rule_sets
        if r.weights
    ]
    if not entries:
        return loan_rows.sparkSession.createDataFrame(
            [], "rule_set string, risk_category string, n_rows bigint, total_loan_value double"
        )
    return _per_set_counts(loan_rows, entries, "rule_set", "risk_category")


def band_with_band_sets(loan_rows: DataFrame, band_sets: list, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows and amount per label of every band set, for the default score."""
    score = risk_score_expr(rules.weights)
    amount = F.col("loan_amount")
    entries = [
        F.struct(F.lit(b.name).alias("band_set"), band_expr(score, b).alias("label"), amount.alias("amount"))
        for b in band_sets
    ]
    return _per_set_counts(loan_rows, entries, "band_set", "label")


def band_migration_matrix(
    loan_rows: DataFrame, rules_a: Rules, rules_b: Rules, bands: BandSet = DEFAULT_BANDS
) -> DataFrame:
    """Rows per (band under A, band under B)."""
    a = band_expr(risk_score_expr(rules_a.weights), bands)
    b = band_expr(risk_score_expr(rules_b.weights), bands)
    return loan_rows.groupBy(a.alias("from_band"), b.alias("to_band")).agg(F.count(F.lit(1)).alias("n_rows"))


def validate_all_rule_sets(loan_rows: DataFrame, rule_sets: list) -> DataFrame:
    """The validation report once per rule set, in two scans for all sets:
    the moments of every numeric field of any set, then one aggregate of all
    NULL and outlier counts, fanned out into each set's rows."""
    required = list(dict.fromkeys(f for r in rule_sets for f in r.required))
    numeric = list(dict.fromkeys(f for r in rule_sets for f in r.numeric))
    quality._require_columns(loan_rows, required + numeric)
    src = quality.with_moments(loan_rows, tuple(numeric)) if numeric else loan_rows
    preds = quality.outlier_predicates(tuple(numeric), 3.0)
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in required]
    aggs += [F.count_if(p).alias(f"o_{f}") for f, p in zip(numeric, preds)]
    agg = src.agg(*aggs)
    entries = []
    for r in rule_sets:
        ok = F.lit(True)
        for f in r.required:
            ok = ok & (F.col(f"n_{f}") == 0)

        def entry(check, field, n, ok=ok, name=r.name):
            return F.struct(
                F.lit(name).alias("rule_set"),
                F.lit(check).alias("check_name"),
                F.lit(field).cast("string").alias("field"),
                n.cast("bigint").alias("n_rows"),
                ok.alias("validation_status"),
            )

        entries.append(entry("total_records", None, F.col("total")))
        entries += [entry("null_count", f, F.col(f"n_{f}")) for f in r.required]
        entries += [entry("outlier_count", f, F.col(f"o_{f}")) for f in r.numeric]
    return agg.select(F.inline(F.array(*entries)))
