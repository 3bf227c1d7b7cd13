"""Named rule-set and band-set comparisons, reading the configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import rulesets
from loanbook.plans import tables
from loanbook.rules import all_rules_from_table, band_set_from_table, band_sets_from_table, rules_from_table


def _config(spark: SparkSession, tables_dir: str):
    return tables.load(spark, tables_dir, "rule_sets"), tables.load(spark, tables_dir, "risk_bands")


def score_all_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount per band under each rule set's weights."""
    rule_sets, risk_bands = _config(spark, tables_dir)
    bands = band_set_from_table(risk_bands, "default")
    return rulesets.score_all_rule_sets(
        tables.loan_records(spark, tables_dir), all_rules_from_table(rule_sets, bands), bands
    )


def band_with_band_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount per label of every band set for the default score."""
    _, risk_bands = _config(spark, tables_dir)
    return rulesets.band_with_band_sets(tables.loan_records(spark, tables_dir), band_sets_from_table(risk_bands))


def band_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loan rows move between bands from the default to the behaviour rules."""
    rule_sets, risk_bands = _config(spark, tables_dir)
    bands = band_set_from_table(risk_bands, "default")
    return rulesets.band_migration_matrix(
        tables.loan_records(spark, tables_dir),
        rules_from_table(rule_sets, "default", bands),
        rules_from_table(rule_sets, "behaviour", bands),
        bands,
    )


def validate_all_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation report once per rule set."""
    rule_sets, _ = _config(spark, tables_dir)
    return rulesets.validate_all_rule_sets(tables.loan_records(spark, tables_dir), all_rules_from_table(rule_sets))


def _set_scores_sql() -> str:
    """Per rule set and loan row: the weighted score in rule order over the
    configuration table (NULL when any used value is NULL)."""
    return """
r AS (SELECT row_number() OVER () AS rid, * FROM loan_records),
n AS (SELECT rid, credit_score, debt_to_income_ratio, payment_history_score, loan_amount, interest_rate FROM r),
v AS (
  FROM n UNPIVOT INCLUDE NULLS
    (val FOR field IN (credit_score, debt_to_income_ratio, payment_history_score, loan_amount, interest_rate))
),
w AS (SELECT DISTINCT rule_set, field, weight, rule_order FROM rule_sets WHERE role = 'weight'),
s AS (
  SELECT w.rule_set, v.rid,
         CASE WHEN count(v.val) = count(*)
              THEN list_reduce(list(v.val * w.weight ORDER BY w.rule_order), lambda a, b: a + b) END AS score
  FROM w JOIN v USING (field) GROUP BY w.rule_set, v.rid
),
bands AS (SELECT DISTINCT band_set, label, upper_bound, band_order FROM risk_bands)"""


def _band_of_sql(score: str, band_set: str) -> str:
    return f"""coalesce(
      (SELECT label FROM bands b WHERE b.band_set = {band_set} AND b.upper_bound IS NOT NULL
         AND b.upper_bound >= {score} ORDER BY b.band_order LIMIT 1),
      (SELECT label FROM bands b WHERE b.band_set = {band_set} AND b.upper_bound IS NULL
         ORDER BY b.band_order LIMIT 1))"""


SCORE_ALL_RULE_SETS_SQL = f"""
WITH {_set_scores_sql()}
SELECT s.rule_set, {_band_of_sql('s.score', "'default'")} AS risk_category, count(*) AS n_rows,
       CAST(sum(CAST(CASE WHEN NOT isnan(r.loan_amount) THEN r.loan_amount END AS DECIMAL(38, 10))) AS DOUBLE) AS total_loan_value
FROM s JOIN r USING (rid) GROUP BY ALL
"""

BAND_WITH_BAND_SETS_SQL = f"""
WITH {_set_scores_sql()}, sets AS (SELECT DISTINCT band_set FROM bands)
SELECT sets.band_set, {_band_of_sql('s.score', 'sets.band_set')} AS label, count(*) AS n_rows,
       CAST(sum(CAST(CASE WHEN NOT isnan(r.loan_amount) THEN r.loan_amount END AS DECIMAL(38, 10))) AS DOUBLE) AS total_loan_value
FROM s JOIN r USING (rid) CROSS JOIN sets WHERE s.rule_set = 'default' GROUP BY ALL
"""

BAND_MIGRATION_MATRIX_SQL = f"""
WITH {_set_scores_sql()}
SELECT {_band_of_sql('a.score', "'default'")} AS from_band, {_band_of_sql('b.score', "'default'")} AS to_band,
       count(*) AS n_rows
FROM s a JOIN s b ON a.rid = b.rid AND a.rule_set = 'default' AND b.rule_set = 'behaviour' GROUP BY ALL
"""
