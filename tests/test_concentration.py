"""Borrower concentration with amounts beyond the range of exact decimals."""

import math

import pytest

from loanbook.operators.exposure import exposure_concentration


@pytest.mark.parametrize("large", [1e29, math.inf])
def test_large_amounts_count(spark, large):
    rows = [("a", large), ("b", 5.0), ("c", None)]
    found = exposure_concentration(spark.createDataFrame(rows, "customer_id string, total_amount double")).first()
    assert (found.n_customers, found.total_amount) == (2, large)
    assert found.largest_share == 1.0 if large < math.inf else math.isnan(found.largest_share)
