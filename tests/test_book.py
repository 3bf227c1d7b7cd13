"""Loan-book, outcome and rule-set reports compared with their reference SQL."""

import pytest

from loanbook.plans import book, quality, rulesets
from tests.conftest import assert_matches_sql, rows_of_spark

CASES = [
    ("current_loan_book", book.current_loan_book, book.CURRENT_LOAN_BOOK_SQL),
    ("merge_loan_changes", book.merge_loan_changes, book.MERGE_LOAN_CHANGES_SQL),
    ("change_activity_by_month", book.change_activity_by_month, book.CHANGE_ACTIVITY_BY_MONTH_SQL),
    ("customer_exposure", book.customer_exposure, book.CUSTOMER_EXPOSURE_SQL),
    ("top_customers_by_exposure", book.top_customers_by_exposure, book.TOP_CUSTOMERS_BY_EXPOSURE_SQL),
    ("outcome_labels", book.outcome_labels, book.OUTCOME_LABELS_SQL),
    ("band_default_rates", book.band_default_rates, book.BAND_DEFAULT_RATES_SQL),
    ("vintage_default_rates", book.vintage_default_rates, book.VINTAGE_DEFAULT_RATES_SQL),
    ("score_discrimination_auc", book.score_discrimination_auc, book.SCORE_DISCRIMINATION_AUC_SQL),
    ("delinquency_by_band", book.delinquency_by_band, book.DELINQUENCY_BY_BAND_SQL),
    ("exposure_concentration", book.exposure_concentration, book.EXPOSURE_CONCENTRATION_SQL),
    ("score_all_rule_sets", rulesets.score_all_rule_sets, rulesets.SCORE_ALL_RULE_SETS_SQL),
    ("band_with_band_sets", rulesets.band_with_band_sets, rulesets.BAND_WITH_BAND_SETS_SQL),
    ("band_migration_matrix", rulesets.band_migration_matrix, rulesets.BAND_MIGRATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tdir, name, fn, sql):
    assert_matches_sql(fn(spark, tdir), tdir, sql, rel=1e-9, abs_=1e-9)


def test_validate_all_rule_sets(spark, tdir):
    out = rulesets.validate_all_rule_sets(spark, tdir)
    default = rows_of_spark(out.where("rule_set = 'default'"), ["check_name", "field", "n_rows", "validation_status"])
    assert sorted(default, key=str) == sorted(rows_of_spark(quality.validation_report(spark, tdir)), key=str)
    statuses = {}
    for r in out.collect():
        statuses.setdefault(r.rule_set, set()).add(r.validation_status)
    assert set(statuses) == {"default", "reduced", "behaviour"}
    assert all(len(v) == 1 for v in statuses.values())
    reduced = {(r.check_name, r.field) for r in out.where("rule_set = 'reduced'").collect()}
    assert reduced == {
        ("total_records", None),
        ("null_count", "loan_id"),
        ("null_count", "customer_id"),
        ("null_count", "loan_amount"),
        ("outlier_count", "loan_amount"),
        ("outlier_count", "interest_rate"),
    }
