"""Near-duplicate search against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import prob_minhash
from loanbook.llm.words import distinct_shingles, slices


def _text(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.choice([1, 2, 3, 9, 12]))) for _ in range(n)]


def _edited(draw: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(["x", "muchlongerword"])
    return words


def _shingle_weights(text: str) -> dict[int, float]:
    _, _, texts = next(slices(pa.array([text])))
    _, shingle, _ = distinct_shingles(texts, prob_minhash.SHINGLE_WORDS)
    return dict(zip(shingle.tolist(), prob_minhash.weights(shingle)))


def test_weights_come_from_the_words_alone():
    draw = random.Random(1)
    words = _text(draw, 60)
    once, spaced = _shingle_weights(" ".join(words)), _shingle_weights("other " + " \n ".join(words * 3))
    assert once.items() <= spaced.items()
    assert len(set(once.values())) > 5 and all(1 <= w <= 1.25 for w in once.values())
    assert list(_shingle_weights("a b c d e").values()) == [1] and list(_shingle_weights("abcdefgh " * 5).values()) == [1.25]


def test_slots_agree_with_the_probability_jaccard_similarity():
    draw, slots, differences = random.Random(2), 512, []
    for edits in range(0, 40, 2):
        words = _text(draw, 150)
        a, b = (_shingle_weights(" ".join(w)) for w in (words, _edited(draw, words, edits)))
        expected = sum(a[s] for s in a.keys() & b.keys()) / sum((a | b).values())
        rows = [np.array(sorted(x), np.uint64) for x in (a, b)]
        own = np.repeat([0, 1], [len(r) for r in rows])
        shingle = np.concatenate(rows)
        x, y = prob_minhash.signatures(own, shingle, prob_minhash.weights(shingle), 2, slots)
        differences.append((x == y).mean() - expected)
    assert max(map(abs, differences)) < 0.1 and abs(np.mean(differences)) < 0.015


@pytest.mark.parametrize("small_bucket, block_shingles", [(16, 1 << 21), (2, 300)])
def test_classes_equal_brute_force(spark, monkeypatch, small_bucket, block_shingles):
    monkeypatch.setattr(prob_minhash, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(prob_minhash, "BLOCK_SHINGLES", block_shingles)  # several blocks a bucket
    draw, texts = random.Random(3), []
    for _ in range(60):
        words = _text(draw, draw.randint(30, 200))
        texts += [" ".join(_edited(draw, words, draw.randint(0, 3))) for _ in range(draw.randint(1, 8))]
    draw.shuffle(texts)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    parent, n_links = list(range(len(texts))), 0
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                n_links += 1
                old, new = sorted((parent[i], parent[j]), reverse=True)
                parent = [new if p == old else p for p in parent]
    assert n_links > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.class_id for r in prob_minhash.near_duplicate_classes(docs).collect()} == dict(enumerate(parent))
