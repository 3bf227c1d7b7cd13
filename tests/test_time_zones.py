"""Reports defined on UTC dates do not depend on the session time zone."""

import pytest

from loanbook.plans import book, quality
from tests.conftest import assert_matches_sql


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_late_arrivals_use_utc_dates(new_york, tdir):
    assert_matches_sql(quality.late_arrival_report(new_york, tdir), tdir, quality.LATE_ARRIVAL_REPORT_SQL)


def test_change_months_use_utc_dates(new_york, tdir):
    assert_matches_sql(book.change_activity_by_month(new_york, tdir), tdir, book.CHANGE_ACTIVITY_BY_MONTH_SQL)
