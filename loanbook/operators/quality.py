"""Data-quality checks of the loan table.

Validation needs the mean and deviation of each numeric field before it can
count outliers.  Both are computed in exactly two scans for any number of
fields: the moments run as one scalar subquery (a single one-row aggregate
that Spark executes first and inlines as literals), and every count runs in
one further aggregate.  Nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import finite, readable_date
from loanbook.rules import DEFAULT_RULES, LOAN_PURPOSES, PAYMENT_FREQUENCIES, Rules

log = logging.getLogger(__name__)

VALUE_COLUMNS = (
    "customer_id",
    "loan_amount",
    "interest_rate",
    "start_date",
    "end_date",
    "payment_frequency",
    "loan_purpose",
    "credit_score",
    "debt_to_income_ratio",
    "payment_history_score",
)


def _require_columns(df: DataFrame, fields) -> None:
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"configured fields missing from the table: {missing}")


def _long_rows(one_row: DataFrame, entries: list) -> DataFrame:
    """Turn a one-row aggregate into long rows with ``F.inline`` over an array
    of structs (no shuffle, no driver round trip)."""
    return one_row.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, required=DEFAULT_RULES.required) -> DataFrame:
    """One row per required field: how many rows hold NULL there (0 included).

    NaN, empty and malformed text are values, not NULLs."""
    _require_columns(df, required)
    agg = df.agg(*[F.count_if(F.col(f).isNull()).alias(f"n{i}") for i, f in enumerate(required)])
    return _long_rows(
        agg,
        [F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("null_count")) for i, f in enumerate(required)],
    )


def moment_columns(numeric=DEFAULT_RULES.numeric) -> list[Column]:
    """Aggregates: per numeric field the count, mean and sample deviation of
    its values that are neither NULL nor NaN."""
    cols = []
    for i, f in enumerate(numeric):
        x = finite(F.col(f).cast("double"))
        cols += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    return cols


def moments_row(df: DataFrame, numeric=DEFAULT_RULES.numeric) -> DataFrame:
    """The moments of all rows, as one row."""
    _require_columns(df, numeric)
    return df.agg(*moment_columns(numeric))


def numeric_moments(df: DataFrame, numeric=DEFAULT_RULES.numeric) -> DataFrame:
    """One row per numeric field: ``n_values``, ``mean`` and sample ``stddev``
    (NULL below two values), outliers included."""
    return _long_rows(
        moments_row(df, numeric),
        [
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"c{i}").alias("n_values"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
            )
            for i, f in enumerate(numeric)
        ],
    )


MOMENTS_COL = "_moments"


def with_moments(df: DataFrame, numeric=DEFAULT_RULES.numeric) -> DataFrame:
    """Attach the numeric fields' moments to every row as one struct column.

    The moments are a single scalar subquery: Spark runs the one-row
    aggregate once, then inlines it as a constant, so no join (and no cross
    join) is needed and the data is scanned twice in all."""
    stats = moments_row(df, numeric)
    packed = stats.select(F.struct(*[F.col(c) for c in stats.columns]).alias("m")).scalar()
    return df.withColumn(MOMENTS_COL, packed)


def outlier_predicates(numeric=DEFAULT_RULES.numeric, sigmas: float = 3.0) -> list:
    """Per numeric field, a predicate over a frame from :func:`with_moments`:
    true when the value lies strictly outside mean +- sigmas x stddev.  A NULL
    or zero deviation flags nothing; NULL and NaN are never outliers."""
    preds = []
    for i, f in enumerate(numeric):
        m, s = F.col(f"{MOMENTS_COL}.m{i}"), F.col(f"{MOMENTS_COL}.s{i}")
        x = F.col(f).cast("double")
        bound = s * F.lit(float(sigmas))
        out = (x > m + bound) | (x < m - bound)
        preds.append(F.coalesce(~F.isnan(x) & (s > 0) & out, F.lit(False)))
    return preds


def outlier_counts(df: DataFrame, numeric=DEFAULT_RULES.numeric, sigmas: float = 3.0) -> DataFrame:
    """One row per numeric field: values strictly more than ``sigmas``
    deviations from the mean.  Outliers stay in the moments."""
    if not numeric:
        return df.sparkSession.createDataFrame([], "field string, outlier_count bigint")
    preds = outlier_predicates(numeric, sigmas)
    agg = with_moments(df, numeric).agg(*[F.count_if(p).alias(f"o{i}") for i, p in enumerate(preds)])
    return _long_rows(
        agg,
        [F.struct(F.lit(f).alias("field"), F.col(f"o{i}").alias("outlier_count")) for i, f in enumerate(numeric)],
    )


def violations_expr(rules: Rules = DEFAULT_RULES, include_outliers: bool = True) -> Column:
    """Array of ``null:FIELD`` then ``outlier:FIELD`` labels, in rule order;
    outlier labels need a frame from :func:`with_moments`."""
    labels = [F.when(F.col(f).isNull(), F.lit(f"null:{f}")) for f in rules.required]
    if include_outliers:
        preds = outlier_predicates(rules.numeric, rules.sigmas)
        labels += [F.when(p, F.lit(f"outlier:{f}")) for f, p in zip(rules.numeric, preds)]
    if not labels:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*labels))


def flagged_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every row failing a check, with its list of failed checks; repeated
    input rows give repeated output rows."""
    _require_columns(df, rules.required)
    v = violations_expr(rules)
    src = with_moments(df, rules.numeric) if rules.numeric else df
    return (
        src.select(*(c for c in ("loan_id", "batch_id", "received_at") if c in df.columns), v.alias("violations"))
        .where(F.size("violations") > 0)
    )


def validation_report(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The loan job's data-quality report as long rows
    ``(check_name, field, n_rows, validation_status)``.

    Status is true exactly when no required field holds a NULL; outliers
    are reported but never fail validation.  An empty table passes."""
    _require_columns(df, rules.required)
    preds = outlier_predicates(rules.numeric, rules.sigmas)
    src = with_moments(df, rules.numeric) if rules.numeric else df
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(f).isNull()).alias(f"n{i}") for i, f in enumerate(rules.required)]
    aggs += [F.count_if(p).alias(f"o{i}") for i, p in enumerate(preds)]
    agg = src.agg(*aggs)
    null_sum = sum((F.col(f"n{i}") for i in range(len(rules.required))), F.lit(0))
    agg = agg.withColumn("ok", null_sum == 0)

    def entry(check, field, n):
        return F.struct(
            F.lit(check).alias("check_name"),
            F.lit(field).cast("string").alias("field"),
            n.cast("bigint").alias("n_rows"),
            F.col("ok").alias("validation_status"),
        )

    entries = [entry("total_records", None, F.col("total"))]
    entries += [entry("null_count", f, F.col(f"n{i}")) for i, f in enumerate(rules.required)]
    entries += [entry("outlier_count", f, F.col(f"o{i}")) for i, f in enumerate(rules.numeric)]
    return _long_rows(agg, entries)


def log_validation(report_rows: list, rule_set: str = "default") -> bool:
    """Log a collected validation report (a few dozen rows); warn on failure.
    Returns the status.  A failure never stops the caller."""
    status = all(r["validation_status"] for r in report_rows) if report_rows else True
    for r in report_rows:
        log.info("validation[%s] %s %s = %s", rule_set, r["check_name"], r["field"], r["n_rows"])
    if not status:
        log.warning("validation[%s] failed: required fields hold NULLs; rows are still scored", rule_set)
    return status


def validation_by_batch(df: DataFrame, manifest: DataFrame, required=DEFAULT_RULES.required) -> DataFrame:
    """Per delivered batch: rows, rows with a NULL required field, status and
    whether the manifest knows the batch.  Rows are reduced to one row per
    batch before the join, so the join moves per-batch counts only."""
    _require_columns(df, required)
    any_null = F.lit(False)
    for f in required:
        any_null = any_null | F.col(f).isNull()
    per_batch = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(any_null).alias("n_rows_with_null")
    )
    known = manifest.select("batch_id", F.lit(True).alias("in_manifest"))
    return per_batch.join(known, "batch_id", "left").select(
        "batch_id",
        "n_rows",
        "n_rows_with_null",
        (F.col("n_rows_with_null") == 0).alias("validation_status"),
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
    )


def date_quality_report(df: DataFrame) -> DataFrame:
    """Counts of missing, unreadable and reversed loan dates, 0 included."""
    s, e = readable_date("start_date"), readable_date("end_date")
    agg = df.agg(
        F.count_if(F.col("start_date").isNull()).alias("a"),
        F.count_if(F.col("start_date").isNotNull() & s.isNull()).alias("b"),
        F.count_if(F.col("end_date").isNull()).alias("c"),
        F.count_if(F.col("end_date").isNotNull() & e.isNull()).alias("d"),
        F.count_if(e < s).alias("e"),
    )
    names = ["start_date_null", "start_date_unreadable", "end_date_null", "end_date_unreadable", "end_before_start"]
    return _long_rows(
        agg, [F.struct(F.lit(n).alias("check_name"), F.col(c).alias("n_rows")) for n, c in zip(names, "abcde")]
    )


def duplicate_loan_rows(df: DataFrame) -> DataFrame:
    """Sets of rows delivered more than once, with their size.

    Rows equal in ``loan_id`` and ``received_at`` are identical in every
    column, so grouping by that pair finds the copies while shuffling two
    columns instead of thirteen; partial aggregation collapses copies before
    the shuffle."""
    return (
        df.groupBy("loan_id", "received_at")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def conflicting_loan_versions(df: DataFrame, value_columns=VALUE_COLUMNS) -> DataFrame:
    """Loans with two or more distinct ``received_at`` versions, and the value
    columns that differ between versions (NULL differs from a value, NaN
    equals NaN).

    Loans with several versions are found from the two key columns first, so
    that values are only read and compared for those.  Two aggregates follow: the first reduces rows to one per version (repeated
    copies collapse map-side) keeping each field's minimum, maximum and
    non-NULL count; the second folds versions per loan.  A field changed when
    its minimum and maximum differ or when it is NULL in some versions only.
    Counting versions as rows of the first aggregate avoids a distinct
    aggregate, which Spark would plan by duplicating every input row."""
    several = df.groupBy("loan_id").agg(F.min("received_at").alias("_a"), F.max("received_at").alias("_b")).where("_a < _b").select("loan_id")
    df = df.join(several, "loan_id", "left_semi")
    per_version = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(value_columns):
        per_version += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    versions = df.groupBy("loan_id", "received_at").agg(*per_version)
    per_loan = [
        F.count(F.lit(1)).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.sum("_n").alias("_n"),
    ]
    for i in range(len(value_columns)):
        per_loan += [F.min(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"), F.sum(f"_nn{i}").alias(f"_nn{i}")]
    g = versions.groupBy("loan_id").agg(*per_loan).where(F.col("n_versions") >= 2)
    flags = []
    for i, c in enumerate(value_columns):
        changed = (~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))) | (
            (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("_n"))
        )
        flags.append(F.when(changed, F.lit(c)))
    return g.select(
        "loan_id",
        "n_versions",
        "first_received_at",
        "last_received_at",
        F.array_compact(F.array(*flags)).alias("changed_fields"),
    )


def category_value_profile(df: DataFrame) -> DataFrame:
    """Every distinct frequency and purpose value (exact text, NULL as one
    value) with its row count and whether it is canonical.

    One scan: each row contributes two ``(field, value)`` entries that are
    aggregated map-side before the shuffle."""
    pairs = F.array(
        F.struct(F.lit("payment_frequency").alias("field"), F.col("payment_frequency").alias("value")),
        F.struct(F.lit("loan_purpose").alias("field"), F.col("loan_purpose").alias("value")),
    )
    counted = df.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = F.when(
        F.col("field") == "payment_frequency", F.col("value").isin(*PAYMENT_FREQUENCIES)
    ).otherwise(F.col("value").isin(*LOAN_PURPOSES))
    return counted.select("field", "value", "n_rows", F.coalesce(canonical, F.lit(False)).alias("canonical"))
