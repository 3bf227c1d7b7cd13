"""Token shards against the tokenizer's own ids of whole texts; all texts are made up for the tests."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from loanbook.llm import token_shards
from tests.conftest import tables_dir

ODD_TEXTS = [None, "", "End. A.B. x, y.. ,", "Don't stop, O'Neill's 3rd", "naïve CAFÉ. é.", "a b\x1fc", "<|endoftext|>. x", "日本語, テキスト.", "İstanbul K.", "a$$$ b'' x's' ...'s 't a--b-- a.'s", "a<|endoftext|>"]


def test_ids_of_every_text(spark):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet")).collect()]
    texts += [(10_000 + k, text) for k, text in enumerate(ODD_TEXTS)]
    tokenizer = Tokenizer.from_file(token_shards.default_tokenizer())
    start, want = 0, []
    for key, text in sorted(texts, key=lambda row: row[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    assert sorted(map(tuple, token_shards.tokenized(docs, token_shards.default_tokenizer()).collect())) == want
