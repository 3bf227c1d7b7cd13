"""Tables updated by key: stopped jobs, repeated updates and snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators.versions import current_loan_book
from loanbook.sources import upserts


def versions(spark, *rows):
    return spark.createDataFrame(list(rows), "loan_id string, t int, v double").select("loan_id", F.timestamp_seconds("t").alias("received_at"), "v")


def values(spark, path):
    return {r.loan_id: r.v for r in upserts.read(spark, path, current_loan_book).collect()}


def test_newest_version_wins_in_any_order(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not upserts.exists(spark, path)
    upserts.create(versions(spark, ("a", 5, 1.0), ("b", 5, 2.0)), path, current_loan_book)
    for _ in range(2):
        upserts.upsert(versions(spark, ("a", 4, 8.0), ("b", 6, 9.0), ("c", 1, None)), path, current_loan_book)
    assert values(spark, path) == {"a": 1.0, "b": 9.0, "c": None}


def test_unfinished_parts_do_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    upserts.create(versions(spark, ("a", 1, 1.0)), path, current_loan_book)
    upserts.upsert(versions(spark, ("a", 2, 2.0)), path, current_loan_book)
    # Without its marker the last part looks as if its job had been stopped.
    last = sorted(os.listdir(path))[-1]
    os.rename(f"{path}/{last}/_SUCCESS", f"{path}/{last}/_stopped")
    assert values(spark, path) == {"a": 1.0}
    upserts.upsert(versions(spark, ("a", 2, 2.0)), path, current_loan_book)
    assert values(spark, path) == {"a": 2.0}


def test_merged_parts_replace_those_they_stand_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_PARTS", 3)
    path = str(tmp_path / "table")
    for k in range(9):
        upserts.upsert(versions(spark, (f"l{k}", k, float(k)), ("a", k, float(k))), path, current_loan_book)
    assert len(upserts._current(spark, path)) <= 3 < len(os.listdir(path))
    assert values(spark, path) == {"a": 8.0} | {f"l{k}": float(k) for k in range(9)}


def test_small_updates_never_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_PARTS", 3)
    path = str(tmp_path / "table")
    table = spark.range(50_000).selectExpr("concat('l', id) AS loan_id", "timestamp_seconds(0) AS received_at", "rand(1) AS v")
    upserts.create(table, path, current_loan_book)
    for k in range(1, 8):
        upserts.upsert(versions(spark, ("l7", k, float(k))), path, current_loan_book)
    assert upserts._current(spark, path)[0].number == 0
    assert spark.read.parquet(*(part.path for part in upserts._current(spark, path)[1:])).count() <= 3
    assert values(spark, path)["l7"] == 7.0 and upserts.read(spark, path, current_loan_book).count() == 50_000


def test_cost_of_merges_follows_the_updates():
    sizes, rewritten = [1000], 0
    for _ in range(2000):
        sizes.append(1)
        if len(sizes) > upserts.MOST_PARTS:
            n = upserts.parts_to_merge(sizes)
            sizes[-n:] = [sum(sizes[-n:])]
            rewritten += sizes[-1]
    assert rewritten < 10 * 2000
