"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.workspace import shared_work_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in batches of about 4 MB, as 10,000 texts may be large; a size set for the session holds."""
    own = spark.conf.get(BATCH_BYTES, None) is None
    if own:
        spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if own:
            spark.conf.unset(BATCH_BYTES)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes what a query within has shuffled as soon as the query ends, not some time later."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the real
    size of the table, so that later joins broadcast it only if it is small."""
    return _written(df, shared_work_dir(df.sparkSession, purpose))


def _written(df: DataFrame, path: str) -> DataFrame:
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed at the end of the block."""
    paths = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(shared_work_dir(spark, purpose))
        return _written(df, paths[-1])

    try:
        yield keep
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep_ids(df: DataFrame, ids: DataFrame, id_col: str, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``df`` whose ``id_col`` is in the stored one-column table ``ids``.

    Up to ``broadcast_rows`` ids are sent to every executor, so that ``df``
    isn't shuffled; beyond that Spark chooses the join."""
    if ids.count() <= broadcast_rows:
        ids = F.broadcast(ids)
    return df.join(ids, id_col, "left_semi")


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count_col: str, most: int = 100_000) -> DataFrame:
    """``rows`` joined with the stored table ``keyed``: one row per ``key``, with the number of ``rows`` that have it.

    Keys of more than ``most`` rows are sent to every executor instead, so that no task gets all rows of
    one key.  There is at most one such key for every ``most`` rows."""
    frequent = F.broadcast(keyed.where(F.col(count_col) > most))
    others = rows.join(frequent.select(key), key, "left_anti").join(keyed.where(F.col(count_col) <= most), key)
    return others.unionByName(rows.join(frequent, key))
