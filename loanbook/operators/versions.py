"""Loan versions: the current loan book and the change feed.

A loan's history is a set of events: every raw loan row at its
``received_at`` and every change at its ``changed_at``.  The current state of
a loan is its winning event: the greatest time; among equal times a change
beats a raw row and a larger ``change_id`` beats a smaller one.  A winning
DELETE removes the loan.  Because the winner is decided by event order, not
arrival order, late or redelivered events can never overwrite newer state,
and applying the same events twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import month_label, trimmed
from loanbook.operators.batches import utc_date
from loanbook.operators.quality import VALUE_COLUMNS

EVENT_ORDER = ("event_at", "event_kind", "change_id")
RECORD_EVENT, CHANGE_EVENT = 0, 1


def current_loan_book(loan_rows: DataFrame) -> DataFrame:
    """One row per ``loan_id``: the row with the greatest ``received_at``.

    Rows equal in loan_id and received_at are identical, so any of them may
    stand for the loan.  The ``row_number() = 1`` filter lets Spark insert a
    per-partition group limit before the shuffle, so repeats and superseded
    versions are dropped map-side."""
    w = Window.partitionBy("loan_id").orderBy(F.col("received_at").desc())
    return loan_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalized_op(op: Column) -> Column:
    """Change operation after trimming white space and ignoring case."""
    return F.upper(trimmed(op))


def record_events(loan_rows: DataFrame) -> DataFrame:
    """Raw loan rows as events."""
    return loan_rows.select(
        "loan_id",
        *VALUE_COLUMNS,
        F.col("received_at").alias("event_at"),
        F.lit(RECORD_EVENT).alias("event_kind"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Usable changes (op UPSERT or DELETE after normalising) as events.
    Redelivered copies of a change are identical events and tie exactly, so
    they need no separate de-duplication pass."""
    op = normalized_op(F.col("op"))
    usable = changes.where(op.isin("UPSERT", "DELETE"))
    return usable.select(
        "loan_id",
        *[F.when(op == "UPSERT", F.col(c)).alias(c) for c in VALUE_COLUMNS],
        F.col("changed_at").alias("event_at"),
        F.lit(CHANGE_EVENT).alias("event_kind"),
        F.col("change_id").cast("bigint").alias("change_id"),
        (op == "DELETE").alias("deleted"),
    )


def winning_events(events: DataFrame) -> DataFrame:
    """The winning event per loan (tombstones included)."""
    w = Window.partitionBy("loan_id").orderBy(*[F.col(c).desc_nulls_last() for c in EVENT_ORDER])
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def live_loans(state: DataFrame) -> DataFrame:
    """The loan table view of a resolved state: tombstones removed."""
    return state.where(~F.col("deleted")).select(
        "loan_id", *VALUE_COLUMNS, F.col("event_at").alias("last_event_at")
    )


def merge_loan_changes(loan_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change feed into the current loan book: newest event per
    loan wins, deletes remove loans, redelivered changes count once, UPSERTs
    of unknown loans add them and DELETEs of unknown loans do nothing."""
    events = record_events(loan_rows).unionByName(change_events(changes))
    return live_loans(winning_events(events))


def ignored_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes whose op is neither UPSERT nor DELETE, NULL included."""
    op = normalized_op(F.col("op"))
    return changes.where(~F.coalesce(op.isin("UPSERT", "DELETE"), F.lit(False))).dropDuplicates(["change_id"])


def change_activity_by_month(changes: DataFrame) -> DataFrame:
    """Per UTC month of ``changed_at``: upserts, deletes, unusable changes and
    distinct loans touched; each distinct change_id counts once.

    Rows equal in change_id are copies, so grouping by (month, loan, change,
    op) collapses redeliveries map-side on four narrow columns; folding per
    (month, loan) and then per month counts loans without a distinct
    aggregate."""
    op = normalized_op(F.col("op"))
    month = month_label(utc_date(F.col("changed_at")))
    distinct_changes = changes.select(month.alias("month"), "loan_id", "change_id", op.alias("op")).distinct()
    usable = F.coalesce(F.col("op").isin("UPSERT", "DELETE"), F.lit(False))
    per_loan = distinct_changes.groupBy("month", "loan_id").agg(
        F.count_if(F.col("op") == "UPSERT").alias("u"),
        F.count_if(F.col("op") == "DELETE").alias("d"),
        F.count_if(~usable).alias("x"),
    )
    return per_loan.groupBy("month").agg(
        F.sum("u").alias("n_upserts"),
        F.sum("d").alias("n_deletes"),
        F.sum("x").alias("n_ignored"),
        F.count(F.lit(1)).alias("n_loans"),
    )
