"""Drift of numeric fields between delivery months."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import finite, month_label
from loanbook.operators.batches import utc_date
from loanbook.workspace import checkpoint_base

DRIFT_FIELDS = ("loan_amount", "interest_rate", "credit_score", "debt_to_income_ratio", "payment_history_score", "risk_score")
RANGES = 2_000


def _splits(cuts: list[float] | None) -> list[float]:
    """Bounds of the ranges between ``cuts``; -0.0 stands for zero, as it is the lower of two equal values."""
    inner = sorted({c for c in cuts or [] if math.isfinite(c)}) or [0.0]
    return [-math.inf, *(c or -0.0 for c in inner), math.inf]


def _values_inside(values: DataFrame, open_ranges: DataFrame) -> DataFrame:
    """How often each value of these ranges occurs in the compared month and in the one before."""
    side = lambda month, now, before: F.struct(F.col(month).alias("month"), F.lit(now).cast("bigint").alias("now"), F.lit(before).cast("bigint").alias("before"))
    sides = open_ranges.select("field", "compared", "range", F.inline(F.array(side("compared", 1, 0), side("previous_month", 0, 1))))
    inner = values.join(F.broadcast(sides), ["field", "month", "range"])
    return inner.groupBy("field", "compared", "range", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def field_drift_by_month(scored: DataFrame, fields=DRIFT_FIELDS, ranges: int = RANGES) -> DataFrame:
    """``(field, month, n_values, previous_month, distance)`` for each delivery month with values of a field.

    ``distance`` is the greatest difference between the two months' shares of
    values up to any number (the Kolmogorov-Smirnov distance), exactly.
    Values are counted in ``ranges`` between approximate quantiles, which gives the
    difference at the end of each range and a bound for it inside.  Only
    ranges whose bound exceeds the greatest difference at an end are then
    counted value by value, so few values are shuffled or sorted."""
    month = month_label(utc_date(F.col("received_at")))
    rows = scored.select(month.alias("month"), *(finite(F.col(f).cast("double")).alias(f) for f in fields))
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(*(F.percentile_approx(f, quantiles, 10_000).alias(f) for f in fields)).first()
    placing = Bucketizer(inputCols=list(fields), outputCols=[f"{f}_range" for f in fields], splitsArray=[_splits(cuts[f]) for f in fields], handleInvalid="keep")
    entries = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.col(f"{f}_range").cast("int").alias("range")) for f in fields]
    values = placing.transform(rows).select("month", F.inline(F.array(*entries))).where("value IS NOT NULL")

    checkpoint_base(scored.sparkSession)
    counts = values.groupBy("field", "month", "range").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    by_month = Window.partitionBy("field").orderBy("month")
    months = counts.groupBy("field", "month").agg(F.sum("n").alias("n_values"))
    months = months.select("*", *(F.lag(c).over(by_month).alias(f"previous_{c}") for c in ("month", "n_values")), F.lead("month").over(by_month).alias("next_month"))

    # A value counts in its own month and, as the one before, in the next.
    both = F.array(
        F.struct(F.col("month").alias("compared"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.col("next_month").alias("compared"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")),
    )
    sums = counts.join(F.broadcast(months.select("field", "month", "next_month")), ["field", "month"]).select("field", "range", F.inline(both))
    sums = sums.where("compared IS NOT NULL").groupBy("field", "compared", "range").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sizes = months.select("field", F.col("month").alias("compared"), "n_values", "previous_month", "previous_n_values")
    upto = Window.partitionBy("field", "compared").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = sums.join(F.broadcast(sizes), ["field", "compared"]).select("*", *(F.sum(c).over(upto).alias(f"{c}_upto") for c in ("now", "before")))

    def difference(now, before):
        return now / F.col("n_values") - before / F.col("previous_n_values")

    now, before = F.col("now_upto"), F.col("before_upto")
    bound = F.greatest(difference(now, before - F.col("before")), -difference(now - F.col("now"), before))
    at_end = F.max(F.abs(difference(now, before))).over(Window.partitionBy("field", "compared"))
    ends = ends.select("*", at_end.alias("at_end"), bound.alias("bound"))

    # Where only one of the months has values, the difference is greatest at an end.
    open_ranges = ends.where("now > 0 AND before > 0 AND bound > at_end").select(
        "field", "compared", "range", "n_values", "previous_month", "previous_n_values",
        (now - F.col("now")).alias("now_below"), (before - F.col("before")).alias("before_below"),
    )
    inner = _values_inside(values, open_ranges)
    inside = Window.partitionBy("field", "compared", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = inner.select("field", "compared", "range", *(F.sum(c).over(inside).alias(c) for c in ("now", "before"))).join(open_ranges, ["field", "compared", "range"])
    within = F.abs(difference(F.col("now") + F.col("now_below"), F.col("before") + F.col("before_below")))
    greatest = ends.select("field", "compared", F.col("at_end").alias("distance")).unionByName(running.select("field", "compared", within.alias("distance")))
    greatest = greatest.groupBy("field", "compared").agg(F.max("distance").alias("distance"))
    return greatest.join(F.broadcast(sizes), ["field", "compared"]).select("field", F.col("compared").alias("month"), "n_values", "previous_month", "distance")
