"""loanbook: a Spark-native analytics engine for consumer loan books.

Every operator is a plain function from DataFrame(s) to DataFrame, built from
Spark's own column expressions so Catalyst can prune, push down and fuse the
work.  Subpackages:

* ``functions``  reusable column expressions (dates, finite values, rounding, hashing)
* ``operators``  scoring, quality checks, portfolio reports, versions, outcomes, models
* ``sources``    readers and writers (CSV / Parquet by suffix, JSON records, batch ingest)
* ``plans``      whole jobs and the named reports over a folder of tables
* ``streaming``  Structured Streaming versions of the scoring and bookkeeping jobs
"""

from loanbook.rules import Rules, BandSet, DEFAULT_RULES, DEFAULT_BANDS

__all__ = ["Rules", "BandSet", "DEFAULT_RULES", "DEFAULT_BANDS"]
