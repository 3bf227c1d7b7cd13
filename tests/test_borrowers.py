"""Features of past days, stacked loans and calibrated score ranges."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loanbook.operators import exposure, history


def test_a_day_begins_at_midnight(spark):
    days = spark.createDataFrame([(d, m) for d in (-3, 0, 19_000, 2_900_000) for m in (-1, 0, 1)], "day long, micros long")
    days = days.withColumn("time", F.timestamp_micros(F.col("day") * history.DAY_MICROS + F.col("micros")))
    assert all(r.first == r.day + (r.micros > 0) for r in days.select("day", "micros", history.first_midnight("time").alias("first")).collect())


def test_stacks_are_linked_by_steps(spark):
    day = dt.date(2024, 1, 1)
    starts = [0, 30, 60, 91, 91, 200]  # steps of 30 days link, one of 31 doesn't
    loans = [("c", str(day + dt.timedelta(d)), float(10**i), i % 2) for i, d in enumerate(starts)] + [(None, str(day), 1.0, 0), ("c", "soon", 1.0, 0)]
    loans = spark.createDataFrame(loans, "customer_id string, start_date string, loan_amount double, batch_id int")
    manifest = spark.createDataFrame([(0, "branch")], "batch_id int, source_system string")
    found = sorted(tuple(r) for r in exposure.loan_stacking(loans, manifest).collect())
    dates = [day + dt.timedelta(d) for d in (0, 60, 91)]
    assert found == [("c", dates[0], dates[1], 3, 111.0, 1), ("c", dates[2], dates[2], 2, 11000.0, 1)]


def _fitted(scores: dict[int, list[int]]) -> dict[int, Fraction]:
    """The best rising rate at each score: the highest over all starts of the lowest mean over all ends."""
    order = sorted(scores)
    rates = {}
    for i, score in enumerate(order):
        lowest = []
        for a in range(i + 1):
            means = []
            for b in range(i, len(order)):
                labels = [y for s in order[a : b + 1] for y in scores[s]]
                means.append(Fraction(sum(labels), len(labels)))
            lowest.append(min(means))
        rates[score] = max(lowest)
    return rates
