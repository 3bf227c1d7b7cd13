"""Where jobs write: the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of a large shuffle gets, about.
ROWS_PER_TASK = 500_000


@contextmanager
def shuffles_for(*inputs: DataFrame) -> Iterator[None]:
    """Jobs run within shuffle into enough partitions for the rows of stored tables.

    Otherwise their number is fixed, and what a task sorts grows with the tables."""
    spark = inputs[0].sparkSession
    name, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name), size: spark.conf.get(size)}
    wanted = sum(table.count() for table in inputs) // ROWS_PER_TASK
    if wanted > int(before[name]):
        spark.conf.set(name, wanted)
        spark.conf.set(size, "16m")  # so that Spark doesn't join them to large ones again
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set: a machine-local folder would not be visible
    to other executors.  Only a local-mode session (one machine) without the
    setting gets a fresh temporary folder, which also becomes its RDD
    checkpoint folder."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    base = tempfile.mkdtemp(prefix="loanbook-checkpoints-")
    sc.setCheckpointDir(base)
    return base


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's outputs inside the shared checkpoint folder.

    Executors on any host can read what another wrote.  Each call gets a new
    sub-folder, so runs never collide."""
    return f"{checkpoint_base(spark).rstrip('/')}/loanbook/{purpose}/{uuid.uuid4().hex}"
