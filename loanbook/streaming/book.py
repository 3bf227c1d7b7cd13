"""Streaming upkeep of the loan book: change-feed merge and borrower exposure.

Both add each micro-batch to a table that is resolved by event order when it is
read (:mod:`loanbook.sources.upserts`), so late or redelivered events never
replace newer state, and a stop at any point loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import exposure, scoring, versions
from loanbook.sources import upserts
from loanbook.streaming.loans import loan_stream

CHANGES_SCHEMA = (
    "change_id bigint, loan_id string, op string, changed_at timestamp, customer_id string, loan_amount double, "
    "interest_rate double, start_date string, end_date string, payment_frequency string, loan_purpose string, "
    "credit_score double, debt_to_income_ratio double, payment_history_score double"
)


def _run(writer, once: bool):
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return q


def stream_merge_changes(
    spark: SparkSession, loan_rows: DataFrame, changes_dir: str, table_path: str, checkpoint: str, once: bool = True
):
    """Apply change files arriving in ``changes_dir`` to the loan table at
    ``table_path`` (created once from ``loan_rows``).  Deleted loans stay in
    the table as tombstones, so that an older change arriving late cannot
    bring a loan back."""
    if not upserts.exists(spark, table_path):
        upserts.create(versions.record_events(loan_rows), table_path, versions.winning_events)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert(versions.change_events(batch), table_path, versions.winning_events)

    stream = spark.readStream.schema(CHANGES_SCHEMA).parquet(changes_dir)
    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), once)


def merged_loan_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The live loan table (tombstones removed) kept at ``table_path``."""
    return versions.live_loans(upserts.read(spark, table_path, versions.winning_events))


def stream_customer_exposure(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str, once: bool = True):
    """Keep the latest version of every loan (greatest ``received_at``,
    whatever the arrival order) at ``state_path`` while loan rows arrive;
    :func:`read_exposure` adds them up per borrower."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert(batch, state_path, versions.current_loan_book)

    stream = loan_stream(spark, source_dir)
    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), once)


def read_exposure(spark: SparkSession, state_path: str) -> DataFrame:
    """Exposure per borrower under the loan versions kept by :func:`stream_customer_exposure`.

    A loan that moved to another borrower counts for that one only."""
    return exposure.customer_exposure(scoring.score_only(upserts.read(spark, state_path, versions.current_loan_book)))
