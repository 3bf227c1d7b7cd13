"""Streaming jobs over arriving loan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import finite, large_money, money, money_sum, readable_date, total_money
from loanbook.operators import quality, reports, scoring
from loanbook.operators.batches import utc_date
from loanbook.plans.tables import LOAN_RECORDS_SCHEMA
from loanbook.rules import DEFAULT_RULES
from loanbook.sources import files


def loan_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan rows from Parquet files arriving in ``source_dir`` (declared schema)."""
    reader = spark.readStream.schema(LOAN_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, once: bool):
    """``once``: process every file that has arrived, then stop (availableNow)."""
    return writer.trigger(availableNow=True) if once else writer


def _run(query, once: bool):
    """Wait for a ``once`` run to finish; return a continuous query running."""
    if once:
        query.awaitTermination()
    return query


def stream_score_loans(spark, source_dir, sink_dir, checkpoint, once=True, max_files_per_trigger=None):
    """Append the scored rows of every arriving loan row to a Parquet table."""
    scored = scoring.scored_loans(loan_stream(spark, source_dir, max_files_per_trigger), DEFAULT_RULES)
    w = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(_start(w, once).start(sink_dir), once)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    return write


def stream_band_counts(spark, source_dir, result_dir, checkpoint, once=True, max_files_per_trigger=None):
    """Maintain rows per risk band; the state store keeps the running counts
    and the full (three-row) result is republished after each micro-batch."""
    counts = reports.risk_distribution(scoring.score_only(loan_stream(spark, source_dir, max_files_per_trigger)))
    w = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result_dir))
    )
    return _run(_start(w, once).start(), once)


def stream_validation_counts(spark, source_dir, result_dir, checkpoint, once=True, max_files_per_trigger=None):
    """Running total rows and NULLs per required field, republished as the
    validation rows ``(check_name, field, n_rows, validation_status)``."""
    req = DEFAULT_RULES.required
    stream = loan_stream(spark, source_dir, max_files_per_trigger)
    agg = stream.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(f).isNull()).alias(f"n{i}") for i, f in enumerate(req)]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        ok = sum((F.col(f"n{i}") for i in range(len(req))), F.lit(0)) == 0
        entries = [F.struct(F.lit("total_records").alias("check_name"), F.lit(None).cast("string").alias("field"), F.col("total").alias("n_rows"), ok.alias("validation_status"))]
        entries += [
            F.struct(F.lit("null_count").alias("check_name"), F.lit(f).alias("field"), F.col(f"n{i}").alias("n_rows"), ok.alias("validation_status"))
            for i, f in enumerate(req)
        ]
        batch.select(F.inline(F.array(*entries))).coalesce(1).write.mode("overwrite").parquet(result_dir)

    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(_start(w, once).start(), once)


def stream_dedupe_records(spark, source_dir, sink_dir, checkpoint, once=True, max_files_per_trigger=None):
    """Pass each ``(loan_id, received_at)`` version on once.

    Rows may arrive in any order, so the seen keys are kept without a
    watermark, in the RocksDB state store, which isn't bound by memory."""
    provider, rocksdb = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = spark.conf.get(provider)
    spark.conf.set(provider, rocksdb)
    deduped = loan_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["loan_id", "received_at"])
    w = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    try:
        query = _start(w, once).start(sink_dir)
    finally:
        spark.conf.set(provider, before)
    return _run(query, once)


def stream_quarantine_invalid(spark, source_dir, clean_dir, quarantine_dir, checkpoint, once=True, max_files_per_trigger=None):
    """Route rows with a NULL required field (reasons ``null:FIELD`` in rule
    order) to quarantine and all others to clean.  Each micro-batch writes
    its own folder of both tables, overwritten on replay, so every row lands
    exactly once."""
    stream = loan_stream(spark, source_dir, max_files_per_trigger)
    reasons = quality.violations_expr(DEFAULT_RULES, include_outliers=False)
    routed = stream.withColumn("reasons", reasons)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{clean_dir}/batch={batch_id}")
            batch.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    w = routed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _run(_start(w, once).start(), once)


def stream_monthly_metrics(spark, source_dir, result_dir, checkpoint, lateness_days: int = 400, once=True, max_files_per_trigger=None):
    """Monthly amount, mean score and mean duration per start month, republished after each micro-batch.

    A month takes rows received up to ``lateness_days`` after its last day; later
    ones only add to ``n_late_rows``.  It is ``final`` once some row was
    received after that time.  Both depend on when rows were received, not on
    the order in which they arrive here or on the start dates of other loans.
    The state is one row per month."""
    scored = scoring.scored_loans(loan_stream(spark, source_dir, max_files_per_trigger), DEFAULT_RULES)
    day = readable_date("start_date")
    closes = F.date_add(F.last_day(day), lateness_days)
    rows = scored.where(day.isNotNull()).withColumns({"month": F.date_format(day, "yyyy-MM"), "closes": closes, "late": utc_date(F.col("received_at")) > closes})
    on_time = lambda c: F.when(~F.coalesce("late", F.lit(False)), F.col(c))
    agg = rows.groupBy("month", "closes").agg(
        F.coalesce(money_sum(on_time("loan_amount")), F.lit(0.0)).alias("total_loan_amount"),
        F.avg(finite(on_time("risk_score"))).alias("avg_risk_score"),
        F.avg(on_time("loan_duration_days")).alias("avg_loan_duration"),
        F.count(on_time("month")).alias("n_rows"),
        F.count_if("late").alias("n_late_rows"),
        F.max("received_at").alias("last_received_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        now = utc_date(F.max("last_received_at").over(Window.partitionBy()))  # over one row per month
        months = batch.withColumn("final", F.coalesce(now > F.col("closes"), F.lit(False))).drop("closes", "last_received_at")
        months.coalesce(1).write.mode("overwrite").parquet(result_dir)

    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(_start(w, once).start(), once)


def incremental_portfolio_summary(spark, source_dir, summary_path, checkpoint, once=True, max_files_per_trigger=None):
    """Keep the portfolio summary current as batch files land.

    The file source's checkpoint is the saved state of processed files, so
    each run reads only new files; per-band partial sums live in the state
    store, and the one-row summary record is rewritten after each
    micro-batch."""
    scored = scoring.scored_loans(loan_stream(spark, source_dir, max_files_per_trigger), DEFAULT_RULES)
    per_band = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loan_duration_days").alias("dur_sum"),
        F.count("loan_duration_days").alias("dur_n"),
        F.sum(money("loan_amount")).alias("amount"),
        F.sum(large_money("loan_amount")).alias("large"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_loans"),
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("risk_category", "n")))).alias("risk_distribution"),
            (F.sum("dur_sum") / F.sum("dur_n")).alias("avg_loan_duration"),
            total_money(F.sum("amount"), F.sum("large")).alias("total_loan_value"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("report_time"),
        )
        files.write_summary_record(summary, summary_path)

    w = per_band.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(_start(w, once).start(), once)
