"""Order and canonical form of tool calls; all calls are made up for the tests."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.llm import tool_calls


def _canonical(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", tool_calls.canonical_json(F.try_parse_json("text")).alias("json"))
    return [r.json for r in rows.orderBy("i").collect()]


def test_equal_numbers_are_written_alike(spark):
    same = [["100", "1e2", "100.0", "1000E-1", "1.00e+2"], ["0", "-0", "0.0", "0e5"], ["-0.5", "-5e-1", "-0.50"], ["0.00000123", "1.23e-6"], ["12.5", "1.25e1"], ["1e30", "10e29"], ["3e-12", "0.000000000003"]]
    for numbers in same:
        assert len(set(_canonical(spark, numbers))) == 1
    written = _canonical(spark, [numbers[0] for numbers in same])
    assert written[:5] == ["100", "0", "-0.5", "0.00000123", "12.5"]
    assert [Decimal(w) for w in written] == [Decimal(numbers[0]) for numbers in same]


def test_strings_and_structure_stay_as_they_are(spark):
    values = [{"b": ['1.0 "2.0" \\', "\\\"1e2\"", 1.50, True, None], "a 1.0": {"z": -3, "é": "x\n\t1e5"}}, [], "1.0", ["\\" * 5, '"' * 3, 7], "x 1.0\\n " * 20_000]
    for value, text in zip(values, _canonical(spark, [json.dumps(v) for v in values])):
        assert json.loads(text) == value
    assert _canonical(spark, ['{"b": 1.0, "a": [2, 3.10]}', "no json", None]) == ['{"a":[2,3.1],"b":1}', None, None]


def _plain_levels(needs: dict[str, list[str]]) -> dict[str, int]:
    done: dict[str, int] = {}
    while ready := [c for c in needs if c not in done and all(n in done for n in needs[c] if n in needs)]:
        done |= {c: 1 + max((done[n] for n in needs[c] if n in needs), default=-1) for c in ready}
    return done


@pytest.mark.parametrize("share_of_cycles", [0, 0.04])
def test_levels_equal_plain_ordering(spark, share_of_cycles):
    draw, rows, expected = random.Random(3), [], {}
    for c in range(40):
        ids = [f"k{i}" for i in range(draw.randint(1, 14))]
        needs = {k: draw.sample(ids[:i] + ["gone"], draw.randint(0, min(i, 2))) for i, k in enumerate(ids)}
        for k in ids:
            if draw.random() < share_of_cycles:
                needs[k].append(draw.choice(ids))
        rows += [(c, k, n) for k, n in needs.items()]
        expected |= {(c, k): level for k, level in _plain_levels(needs).items()}
    calls = spark.createDataFrame(rows, "conversation int, call_id string, needs array<string>")
    got = [((r.conversation, r.call_id), r.level) for r in tool_calls.levels(calls).collect()]
    assert len(got) == len(expected) and dict(got) == expected


def test_a_chain_of_a_thousand_calls_takes_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name, store=tool_calls.stored: tables.append(name) or store(df, name))
    calls = spark.range(1000).selectExpr("'c' AS conversation", "id AS call_id", "CASE WHEN id > 0 THEN array(id - 1) ELSE array() END AS needs")
    assert all(r.level == r.call_id for r in tool_calls.levels(calls).collect())
    assert len(tables) < 30
