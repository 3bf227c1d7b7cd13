"""Tables that are updated by key while old files stay as they are.

A table is a folder of numbered parts.  An update only adds a part, and reading
resolves the rows of all current parts to one per key.  When there are many,
the newest ones are merged into a new part that stands for them.  How many
depends on their sizes: older parts are merged in only once the
newer ones together have grown as large, so the cost of an update follows its own size and not
that of the table.

A part counts once Spark has marked it as finished, so a job that is stopped
anywhere leaves the table as it was before.  Repeating an update adds rows
that resolve to the same result.  One job at a time may write to a table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

#: More current parts than this are merged, which keeps reads cheap.
MOST_PARTS = 16

Resolve = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """Part ``number`` of a table, which stands for all parts from ``since`` on."""

    number: int
    since: int
    path: str


def _parts(spark: SparkSession, path: str, marker: str = "/_SUCCESS") -> list[Part]:
    """The table's finished parts (all parts with an empty ``marker``), in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/part-*{marker}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [(f.getPath().getParent() if marker else f.getPath()).toString() for f in found]
    named = [(re.search(r"part-(\d+)-since-(\d+)$", folder), folder) for folder in folders]
    return sorted(Part(int(name[1]), int(name[2]), folder) for name, folder in named if name)


def _current(spark: SparkSession, path: str) -> list[Part]:
    """The parts that no later part stands for, in order."""
    kept: list[Part] = []
    for part in reversed(_parts(spark, path)):
        if not kept or part.number < kept[-1].since:
            kept.append(part)
    return kept[::-1]


def _size(spark: SparkSession, part: Part) -> int:
    folder = spark._jvm.org.apache.hadoop.fs.Path(part.path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def _add(rows: DataFrame, path: str, since: int | None = None) -> None:
    used = _parts(rows.sparkSession, path, "")
    number = used[-1].number + 1 if used else 0
    rows.write.parquet(f"{path.rstrip('/')}/part-{number:012d}-since-{number if since is None else since:012d}")


def parts_to_merge(sizes: list[int]) -> int:
    """How many of the newest parts to merge: two at least, and on until the next older one is larger than all of them."""
    merged, total = 1, sizes[-1]
    while merged < len(sizes) and (merged < 2 or sizes[-merged - 1] <= total):
        total += sizes[-merged - 1]
        merged += 1
    return merged


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_parts(spark, path))


def create(rows: DataFrame, path: str, resolve: Resolve) -> None:
    """Write the first part of a table."""
    _add(resolve(rows), path)


def upsert(updates: DataFrame, path: str, resolve: Resolve) -> None:
    """Add ``updates``, which have the table's columns.

    ``resolve`` returns one row per key; its choice must not depend on the order or number of equal rows."""
    spark = updates.sparkSession
    _add(resolve(updates), path)
    current = _current(spark, path)
    if len(current) > MOST_PARTS:
        newest = current[-parts_to_merge([_size(spark, part) for part in current]) :]
        _add(resolve(spark.read.parquet(*(part.path for part in newest))), path, newest[0].since)


def read(spark: SparkSession, path: str, resolve: Resolve) -> DataFrame:
    """The table's current rows, one per key."""
    return resolve(spark.read.parquet(*(part.path for part in _current(spark, path))))
