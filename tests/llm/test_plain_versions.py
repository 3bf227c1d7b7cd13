"""Corpus operators and the pipeline against plain Python versions; all odd texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import corpus_pipeline
from loanbook.llm import language_id, mixing, quality_rules, warc
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " \t\n", "a", "a a a", "a a a a", "a b c a b c", "x\ny\nx\n \n \nx ", "x\r\nx\r\nx", "é é #$ <|>* é", "a b c d a b", "日本 語 日本 語 日本 語",
    "one two three\none two three\n\none two three four", "\x1fa \x0b#\x0c# %&", "w " * 5000, "a b a b a b",
]


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_measures(spark):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet")).collect()]
    texts += [(10_000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(*t, "aa") for t in texts], "doc_id bigint, text string, lang string")
    rows = quality_rules.text_measures(docs).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r.id: tuple(r)[1:] for r in rows} == {key: _counts(text) for key, text in texts}
    sizes = mixing.mix_sources(docs.withColumnRenamed("lang", "source")).select("doc_id", "size").collect()
    assert {r.doc_id: r["size"] for r in sizes} == {key: _counts(text)[0] for key, text in texts}


def test_archived_pages(spark, tmp_path):
    pages = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "pages.parquet"))
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    newest = {payload: page for page, payload in sorted(payloads.items())}
    want = {
        page: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if newest[p] == page else ("revisit", newest[p])))
        for page, p in payloads.items()
    }
    found = warc.read_bundles(warc.write_bundles(pages, str(tmp_path))).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want
    assert all(bytes(r.payload) == payloads[r.page_id] for r in found if r.record_type == "response")


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet"))
    found = language_id.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)


def test_pipeline_places_all_kept_tokens_without_gaps(spark):
    placed = sorted((r.start, r.n_tokens, r.doc_id) for r in corpus_pipeline.run(spark, tables_dir("sf0.001")).collect())
    assert placed and all(a[0] + a[1] == b[0] for a, b in zip(placed, placed[1:]))
    assert max(Counter(doc for *_, doc in placed).values()) <= mixing.MOST_COPIES
