"""Repayment schedules: every instalment that current loans still promise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import month_label, readable_date, trimmed

#: Instalments a year; weekly ones are 7 days apart, two-weekly ones 14, monthly ones a calendar month.
PERIODS = {"WEEKLY": 52, "BIWEEKLY": 26, "MONTHLY": 12}


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def repayment_terms(loans: DataFrame) -> DataFrame:
    """Add ``frequency``, ``first_day``, ``n_instalments``, the ``period_rate`` and why a loan has no schedule.

    ``left_out`` is NULL for loans with a schedule; else the first that
    applies of ``frequency``, ``no instalment``, ``amount`` and ``rate``."""
    start, end = readable_date("start_date"), readable_date("end_date")
    days = F.datediff("last_day_due", "first_day")
    months = 12 * (F.year("last_day_due") - F.year("first_day")) + F.month("last_day_due") - F.month("first_day")
    # The last month counts only if its due day is reached.
    months = months - (F.add_months("first_day", months) > F.col("last_day_due")).cast("int")
    frequency = F.col("frequency")
    count = F.when(frequency == "WEEKLY", F.floor(days / 7)).when(frequency == "BIWEEKLY", F.floor(days / 14)).when(frequency == "MONTHLY", months)
    per_year = F.element_at(F.create_map(*(F.lit(x) for pair in PERIODS.items() for x in pair)), frequency)
    reason = (
        F.when(~F.coalesce(frequency.isin(*PERIODS), F.lit(False)), "frequency")
        .when(F.coalesce(F.col("n_instalments") < 1, F.lit(True)), "no instalment")
        .when(~_usable(F.col("loan_amount")) | (F.col("loan_amount") <= 0), "amount")
        .when(~_usable(F.col("interest_rate")) | (F.col("interest_rate") < 0), "rate")
    )
    terms = loans.withColumns({"frequency": F.upper(trimmed("payment_frequency")), "first_day": start, "last_day_due": end})
    terms = terms.withColumns({"n_instalments": count.cast("int"), "period_rate": F.col("interest_rate") / 100 / per_year})
    return terms.withColumn("left_out", reason).drop("last_day_due")


def instalments(terms: DataFrame) -> DataFrame:
    """``(loan_id, instalment, due_on, due, interest)`` for every instalment of the loans with a schedule.

    All instalments of a loan are equal; its last ones hold less interest, as
    less is still owed.  Of instalment ``k`` of ``n``, the part that repays the loan
    is the whole, discounted over the ``n - k + 1`` periods left."""
    growth = F.log1p("period_rate")
    due = F.when(F.col("period_rate") == 0, F.col("loan_amount") / F.col("n_instalments")).otherwise(
        F.try_divide(F.col("loan_amount") * F.col("period_rate"), -F.expm1(-F.col("n_instalments") * growth))
    )
    k = F.col("instalment")
    due_on = F.when(F.col("frequency") == "MONTHLY", F.add_months("first_day", k)).otherwise(
        F.date_add("first_day", k * F.when(F.col("frequency") == "WEEKLY", 7).otherwise(14))
    )
    scheduled = terms.where("left_out IS NULL").select("*", due.alias("due"), growth.alias("growth"))
    scheduled = scheduled.withColumn("instalment", F.explode(F.sequence(F.lit(1), F.col("n_instalments"))))
    interest = F.col("due") * -F.expm1(-(F.col("n_instalments") - k + 1) * F.col("growth"))
    return scheduled.select("loan_id", "instalment", due_on.alias("due_on"), "due", interest.alias("interest"))


def scheduled_repayments_by_month(terms: DataFrame) -> DataFrame:
    """Instalments, their sum and the interest in them per calendar month.

    Tasks add up their loans' instalments by month, so none of them is shuffled."""
    month = month_label("due_on").alias("month")
    return instalments(terms).groupBy(month).agg(F.count(F.lit(1)).alias("n_instalments"), F.sum("due").alias("total_due"), F.sum("interest").alias("interest_due"))


def loans_left_out(terms: DataFrame) -> DataFrame:
    """``(left_out, n_loans)``: loans without a schedule by reason."""
    return terms.where("left_out IS NOT NULL").groupBy("left_out").agg(F.count(F.lit(1)).alias("n_loans"))
