"""Very large, infinite and nearly constant values, odd text around operations, and overlapping paths."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.functions import money_sum
from loanbook.operators.reports import correlation_matrix
from loanbook.operators.versions import normalized_op
from loanbook.rules import rules_from_table


@pytest.mark.parametrize("amounts, total", [([1.0, math.inf, 3.0], math.inf), ([1e29, 5.0], 1e29 + 5), ([0.1, 0.2, None, math.nan], 0.3), ([None], None)])
def test_money_sum_keeps_every_amount(spark, amounts, total):
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert df.agg(money_sum("a")).first()[0] == total


def test_correlation_of_nearly_constant_and_infinite_fields(spark):
    x, y = [250000.01, 250000.02, 250000.04], [1.0, 2.0, 3.5]
    df = spark.createDataFrame([(*p, None) for p in zip(x, y)] + [(None, 4.0, 1.0), (9.0, None, 2.0)], "x double, y double, z double")
    got = {(r.field_x, r.field_y): r.correlation for r in correlation_matrix(df.limit(3), ("x", "y")).collect()}
    assert math.isclose(got["x", "y"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    infinite = df.withColumn("x", F.when(F.col("y") == 1, math.inf).otherwise(F.col("x")))
    got = {(r.field_x, r.field_y): r.correlation for r in correlation_matrix(infinite, ("x", "y")).collect()}
    assert got["x", "y"] is None and got["x", "x"] is None and got["y", "y"] == 1


def test_operations_ignore_all_surrounding_white_space(spark):
    df = spark.createDataFrame([("\tUPSERT",), ("delete\n",)], "op string")
    assert [r[0] for r in df.select(normalized_op(F.col("op"))).collect()] == ["UPSERT", "DELETE"]


def test_unknown_rule_set_is_an_error(spark):
    table = spark.createDataFrame([], "rule_set string, role string, field string, weight double, rule_order int")
    with pytest.raises(ValueError):
        rules_from_table(table, "nothing")
