"""Packed sequences against the tokenizer's own ids of whole texts; all texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanbook.llm import byte_tokens, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", None, "a", " ", "  two  spaces ", "tab\t end\n", "naïve 日本語  x", "<|endoftext|> as text<|endoftext|>", "don't  stop. Now,  'tis\n\n  it ", "x" * 5000, "end. ", " a, b.\nc. d", "a\n b. c", "é. ß, 日.", "\nx y.\nz's it's.\n\na b\n", "a$$$ it'' x's' ...'s 't a.<|endoftext|>. \x1c\nb", "a\r\nb c\n\x1fd"]


def _rows(n: int) -> list[tuple]:
    draw = random.Random(n)
    word = lambda: "".join(draw.choice("aeioustrn") for _ in range(draw.randint(1, 9)))
    return [(i // 2, ODD_TEXTS[i] if i < len(ODD_TEXTS) else " ".join(word() for _ in range(draw.choice([3, 80, 300, 900]))), "x", 0) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 12, 400])
def test_sequences_hold_every_token_once(spark, n):
    rows = _rows(n)
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "row int, doc_id int, text string, tokens string, start int").repartition(3)
    sequences = packing.pack_documents(docs, TOKENIZER, id_col="row").collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    found: dict[int, list] = {}
    for s in sequences:
        ids = np.frombuffer(s.tokens, "<u4")
        assert len(ids) <= packing.CAPACITY and len(ids).bit_count() == 1  # nothing to pad
        assert [p.offset for p in s.pieces] == np.cumsum([0, *(p.length for p in s.pieces)])[:-1].tolist()
        assert sum(p.length for p in s.pieces) == len(ids)
        for p in s.pieces:
            found.setdefault(p.id, []).append((p.start, ids[p.offset : p.offset + p.length].tolist(), p.doc_tokens))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, (_, text, *_) in enumerate(rows)}
    assert {k: sum((ids for _, ids, _ in sorted(pieces)), []) for k, pieces in found.items()} == want
    for k, pieces in found.items():
        starts = np.cumsum([0, *(len(ids) for _, ids, _ in sorted(pieces))])
        assert [start for start, *_ in sorted(pieces)] == starts[:-1].tolist() and {n for *_, n in pieces} == {starts[-1]}


def test_short_sequences_are_few(spark):
    docs = spark.createDataFrame(_rows(400), "doc_id int, text string, tokens string, start int").coalesce(1)
    lengths = [len(s.tokens) // 4 for s in packing.pack_documents(docs, TOKENIZER).collect()]
    short = [n for n in lengths if n < packing.CAPACITY]
    assert len(lengths) > 100 and len(short) == len(set(short)) <= 10


def test_differencing_divides_into_near_equal_windows():
    draw = random.Random(4)
    for k, most in [(1, 9), (7, 60), (40, 250)]:
        sizes = [draw.randint(1, most) for _ in range(12 * k)]
        windows = packing.near_equal(sizes, k)
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        sums = [sum(sizes[i] for i in w) for w in windows]
        assert max(sums) - min(sums) <= most // 4
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in w) for w in packing.near_equal([8, 7, 6, 5, 4], 2)) == [14, 16]


def test_windows_fill_up_although_pieces_are_large():
    pool = [packing.Piece(i, b"", 0, n) for i, n in enumerate([1000, 900, 800, 700, 600, 90])]
    full, rest = packing.fill(pool)
    assert [sum(p.length for p in w) for w in full] == [1024] * 3 and sum(p.length for p in rest) == 4090 - 3 * 1024
    assert [sum(p.length for p in w) for w in packing.short_windows(rest)] == [512, 256, 128, 64, 32, 16, 8, 2]


FRAGMENTS = [" ", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x00", "\u00a0", "the", "Stop", "é", "ÿ", "×", "ª", "ß", "ſ", "İ", "日本", "и", "12", "²", ".", ",", "'", "'s", "'ll", "--", "<", "<|endoftext|>", "“", "_", "🙂"]


def test_ids_of_mixed_texts(monkeypatch):
    draw = random.Random(7)
    texts = [None, *("".join(draw.choices(FRAGMENTS, k=draw.randint(0, 14))) for _ in range(4000))]
    whole = Tokenizer.from_file(TOKENIZER)
    want = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    for size in (1, 2000, 32 << 20):
        monkeypatch.setattr(byte_tokens, "TOGETHER", size)
        some = texts if size > 1 else texts[:50]
        found = byte_tokens.ByteTokenizer(TOKENIZER).encode(pa.array(some, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want[: len(some)]


def test_new_words_are_encoded_many_at_a_time():
    class Counted:
        def __init__(self, inner):
            self.inner, self.calls = inner, 0

        def __getattr__(self, name):
            def call(*args, **options):
                self.calls += 1
                return getattr(self.inner, name)(*args, **options)

            return call

    tokenizer = byte_tokens.ByteTokenizer(TOKENIZER)
    tokenizer.model, tokenizer.tokenizer = Counted(tokenizer.model), Counted(tokenizer.tokenizer)
    words = ["".join("aeioustrné"[int(d)] for d in str(n)) for n in range(10_000, 13_000)]
    texts = [" ".join(["So", *(word + mark for word in words[i : i + 100] for mark in ("", ",", ".\nAnd"))]) for i in range(0, 3000, 100)]
    assert len(list(tokenizer.encode(pa.array(texts)))) == 30
    assert tokenizer.model.calls + tokenizer.tokenizer.calls <= 100
