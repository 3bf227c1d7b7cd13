"""One clean, typed table of current loans."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import finite, readable_date, trimmed
from loanbook.functions.columns import WHITE_SPACE
from loanbook.rules import DEFAULT_RULES, LOAN_PURPOSES, PAYMENT_FREQUENCIES

NUMBERS = ("loan_amount", "interest_rate", "credit_score", "debt_to_income_ratio", "payment_history_score")


def filled_text(c: str) -> Column:
    """The text without surrounding white space, NULL if nothing is left."""
    return F.nullif(trimmed(c), F.lit(""))


def expected_value(c: str, expected: tuple[str, ...]) -> Column:
    """The expected value that a text means, whatever its case and inner white space; any other text as it is."""
    text = filled_text(c)
    name = F.translate(F.regexp_replace(text, f"[{WHITE_SPACE}]+", "_"), ascii_lowercase, ascii_uppercase)
    return F.when(name.isin(*expected), name).otherwise(text)


def clean_loans(loans: DataFrame, required=DEFAULT_RULES.required) -> DataFrame:
    """The same loans with typed dates, tidy texts, no NaN, and ``missing_fields``.

    That lists the ``required`` fields without a value, in rule order.  A
    projection: nothing is shuffled, and no loan is dropped."""
    clean = loans.withColumns(
        {
            "customer_id": filled_text("customer_id"),
            "payment_frequency": expected_value("payment_frequency", PAYMENT_FREQUENCIES),
            "loan_purpose": expected_value("loan_purpose", LOAN_PURPOSES),
            "start_date": readable_date("start_date"),
            "end_date": readable_date("end_date"),
            **{c: finite(c) for c in NUMBERS},
        }
    )
    missing = [F.when(F.col(f).isNull(), F.lit(f)) for f in required]
    return clean.withColumn("missing_fields", F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>"))
