"""Aligned tokens against both tokenizers' own ids of whole texts; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanbook.llm import tokenizer_spans
from tests.conftest import tables_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD_TEXTS = [
    None, "", " ", "  ", "a ", "a  b", "a  ", "\n", "x\n y", " lead", "日本語 のテキスト", "naïve café \U0001f600\U0001f600", "under ▁ score", "<s> </s> <unk> <0x41> <|endoftext|>",
    "it's, we'll. END", "\x00\x01 \x7f", "tab\tand hard space", "it's, we'll. END", "a" * 3000, "ΑΒΓ абв عربي", "price: $1,234.50!!!",
]


def _plain(texts: list) -> list[tuple]:
    """What both tokenizers give for whole texts, aligned by their bytes alone."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = tokenizer_spans.byte_letters()
    aligned = []
    for text in texts:
        a = b = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
            bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                a = b = []
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            k, m, size_a, size_b = i + 1, j + 1, len(bytes_a[i]), len(bytes_b[j])
            while size_a != size_b:
                if size_a < size_b:
                    size_a, k = size_a + len(bytes_a[k]), k + 1
                else:
                    size_b, m = size_b + len(bytes_b[m]), m + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        aligned.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(pair for *_, links in aligned for pair in links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(a, b, groups, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)) for a, b, groups, links in aligned]


def _rated(docs, **names):
    aligned = tokenizer_spans.align_tokenizers(docs, *FILES, **names).persist()
    return tokenizer_spans.rate_links(aligned, tokenizer_spans.aligner(*FILES).pairs)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD_TEXTS)], "doc_id int, text string, links string, n_a int").repartition(3)
    found = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in _rated(docs).collect()}
    want = _plain(ODD_TEXTS)
    assert [found[k] for k in range(len(want))] == want
    assert want[12][0] == 0 < want[13][0]  # the piece tokenizer writes a space as the mark in the first
    assert _rated(docs.limit(0)).count() == 0


def test_whole_table(spark):
    folder = tables_dir("sf0.001")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").collect()
    want = [(r.doc_id, a, b, n, n, best, total, hashlib.sha256(groups.encode()).hexdigest() if groups else "") for r, (a, b, groups, n, best, total) in zip(texts, _plain([r.text for r in texts]))]
    assert [tuple(r) for r in tokenizer_spans.aligned_documents(spark, folder).orderBy(F.col("doc_id")).collect()] == want
