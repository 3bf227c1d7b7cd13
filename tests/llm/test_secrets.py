"""The secret scan against plain searches, and on long texts; all credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from loanbook.llm import secrets

PLAIN = {
    "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def _plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            if {"assign": lambda: len(m[1]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]():
                found.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _made_up_text(draw: random.Random) -> str:
    value = lambda letters, least, most: "".join(draw.choice(letters) for _ in range(draw.randint(least, most)))
    parts = [
        lambda: draw.choice(["password", "Api_Key", "TOKEN", "apikey"]) + draw.choice(["=", ": '", '" : "', " ", "=="]) + value("abc123+/", 3, 30),
        lambda: "AKIA" + value("ABC123", 10, 20), lambda: value("0123456789abcdef", 15, 40), lambda: value("éß😀 word\n", 1, 20),
        lambda: value("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 20, 40),
    ]
    return "".join(draw.choice(parts)() + draw.choice(["", " ", "\n"]) for _ in range(draw.randint(0, 25)))


def test_spans_equal_plain_searches(spark):
    draw = random.Random(2)
    texts = [_made_up_text(draw) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None)], "doc_id int, text string")
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(docs, secrets.labelled_strings(docs)).collect()}
    assert got.pop(400) == [] and len(got) == 400
    n_random = 0
    for doc_id, found in got.items():
        known = _plain_spans(texts[doc_id])
        assert [(s.start, s.end, s.kind) for s in found if s.kind != "random"] == known
        assert all(s.found == texts[doc_id][s.start : s.end] for s in found)
        extra = [s for s in found if s.kind == "random"]
        assert not any(s.start < end and start < s.end for s in extra for start, end, _ in known)
        n_random += len(extra)
    assert n_random > 100


def test_time_follows_the_length_of_a_text(spark):
    samples = secrets.labelled_strings(spark.createDataFrame([(i, "maximum_connection_count") for i in range(20)], "doc_id int, text string"))
    samples = spark.createDataFrame(samples.collect(), samples.schema)
    draw = random.Random(1)
    long_run = "".join(draw.choice("ABCDabcd0123+/wxyz") for _ in range(400_000))
    for unit, n in [("configuration_directory_name token=abcdef12 ", 10_000), (long_run, 1)]:
        seconds = []
        for times in (1, 1, 4):  # the first run warms up
            docs = spark.createDataFrame([(1, unit * n * times)], "doc_id int, text string")
            began = time.monotonic()
            assert secrets.find_secrets(docs, samples).first().secrets
            seconds.append(time.monotonic() - began)
        assert seconds[2] < 8 * seconds[1] + 2  # sixteen times as long if it were quadratic
        print(seconds)
