"""Ranked documents against a plain scoring of every document; all texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import pytest

from loanbook.llm import lexical_search
from tests.conftest import tables_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    counts = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items:
        wanted = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in TERM.findall((text or "").translate(SMALL))}
        scored = []
        for key, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // max(1, n_terms)
            scored.append((sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in wanted.items() if t in c), key))
        best = sorted((s for s in scored if s[0] > 0), key=lambda s: (-s[0], s[1] is not None, s[1] or 0))[:most]
        rows += [(item, rank, key, score) for rank, (score, key) in enumerate(best, 1)]
    return rows


def _key(row: tuple) -> tuple:
    return tuple((x is not None, x or 0) for x in row)


@pytest.fixture(params=[1, 3, 50])
def most(request):
    return request.param


def test_best_documents_equal_a_plain_scoring(spark, most, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)  # several blocks of queries
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(3)) for _ in range(150)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.04)), 149)] for _ in range(n))
    docs = [(k, text(draw.choice([1, 5, 40, 200]))) for k in range(300)]
    docs += [(None, docs[7][1]), (7, docs[7][1]), (400, None), (401, ""), (402, "!? \n"), (403, docs[9][1].upper()), (404, "Été É été-x"), (405, f"{words[0]}\x00{words[1]}_{words[2]}")]
    items = [(k, text(draw.choice([2, 20, 90]))) for k in range(12)] + [(3, docs[7][1]), (None, docs[9][1]), (20, None), (21, "..."), (22, "nowhere"), (23, "ÉTÉ É")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, terms string, score int").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    found = [tuple(r) for r in lexical_search.rank_documents(frame, asked, most).collect()]
    assert sorted(found, key=_key) == sorted(_plain(docs, items, most), key=_key)
    if most == 1:
        assert lexical_search.rank_documents(frame.limit(0), asked).count() == lexical_search.rank_documents(frame, asked.limit(0)).count() == 0


def test_masks_beyond_64_words():
    draw = random.Random(1)
    found = [sorted(draw.sample(range(40), draw.choice([1, 39, 40]))) for _ in range(130)]
    first, number = lexical_search.groups(lexical_search.masks(found, 40))
    sets = [frozenset(j for j, documents in enumerate(found) if d in documents) for d in range(40)]
    assert len(first) == len(set(sets)) and all((number[a] == number[b]) == (sets[a] == sets[b]) for a in range(40) for b in range(40))


def test_whole_table(spark):
    folder = tables_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, lexical_search.ranked_documents(spark, folder).collect())) == sorted(_plain(docs, items, 50))
