"""Corpus operators on small tables with odd rows; all texts and credentials are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.llm import decontamination, kneser_ney, language_id, mixing, prob_minhash, quality_rules, secrets, tables, token_shards, tool_calls, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, hash string, size int, n int"
EXTRA = ("x", "y", 1, 2)  # columns whose names the operators use themselves


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioubcdfg") for _ in range(draw.randint(2, 7))) for _ in range(n))


LONG = _words(1, 200)
EDITED = LONG.replace(LONG.split()[100], "changed", 1)
ROWS = [
    (1, LONG, "aa", "s1", *EXTRA),
    (2, LONG, None, None, *EXTRA),
    (3, EDITED, "aa", "s1", *EXTRA),
    (4, _words(2, 60), "bb", "s2", *EXTRA),
    (5, None, "bb", "s2", *EXTRA),
    (6, "", None, "s2", *EXTRA),
    (7, "42 !!", "aa", None, *EXTRA),
    (8, _words(3, 30_000), "aa", "s3", *EXTRA),
    (8, _words(3, 30_000), "aa", "s3", *EXTRA),
]


@pytest.fixture(scope="module", params=["odd rows", "empty"])
def docs(request, spark):
    return spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (4, None), (8, 1), (99, 0)], "doc_id bigint, quality int")


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_every_document_gets_one_row(docs, labels):
    everyone = _ids(docs)
    assert _ids(quality_rules.apply_quality_rules(docs, labels)) == everyone
    assert _ids(kneser_ney.judge_by_perplexity(docs, labels)) == everyone
    assert _ids(language_id.predict_languages(docs)) == everyone
    assert _ids(mixing.mix_sources(docs)) == everyone
    assert _ids(token_shards.tokenized(docs, token_shards.default_tokenizer())) == everyone
    assert _ids(secrets.find_secrets(docs, secrets.labelled_strings(docs))) == everyone


def test_near_duplicates_by_class(docs):
    classes = {r.doc_id: r.class_id for r in prob_minhash.near_duplicate_classes(docs).collect()}
    if classes:
        assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
        assert _ids(prob_minhash.without_near_duplicates(docs)) == [1, 4, 5, 6, 7, 8]


def test_rows_without_an_id_stay(spark):
    rows = [(None, LONG, "s"), (None, LONG, "s"), (1, LONG, "s"), (2, EDITED, "s"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    classes = [(r.doc_id, r.class_id, r.class_size) for r in prob_minhash.near_duplicate_classes(docs).collect()]
    assert sorted(c for c in classes if c[0]) == [(1, 1, 2), (2, 1, 2)] and classes.count((None, None, 1)) == 3
    assert [r.doc_id for r in prob_minhash.without_near_duplicates(docs).orderBy("doc_id").collect()] == [None] * 3 + [1]
    # All copies that the mix may take: nothing is left out.
    # One source whose target is 1.5 times its size: each row is taken at least once.
    mixed = mixing.mixture(docs.withColumn("source", F.lit("s")))
    assert mixed.where("doc_id IS NULL").count() >= 3
    assert mixed.count() == mixing.mix_sources(docs.withColumn("source", F.lit("s"))).agg(F.sum("copies")).first()[0]


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i, i % 3 if i % 2 else 7) for i in range(40)], "id int, k int")
    counted = rows.groupBy("k").agg(F.count("*").alias("n"))
    for most in (0, 10, 100):
        joined = tables.join_counted(rows, counted, "k", "n", most).select("id", "k", "n")
        assert sorted(joined.collect()) == sorted(rows.join(counted, "k").select("id", "k", "n").collect())


def test_repeated_blocks_hide_no_near_duplicate():
    texts = []
    for seed in range(200):
        block, rest = _words(2 * seed, 60), _words(2 * seed + 1, 150)
        texts += [f"{block} {rest}", f"{block} " * 20 + rest]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts, "digest": texts})
    buckets = [set(b) for out in prob_minhash._band_rows([batch]) for b in out.column("buckets").to_pylist()]
    assert all(a & b for a, b in zip(buckets[::2], buckets[1::2]))


def test_benchmark_items_with_edits(spark, docs):
    item = " ".join(LONG.split()[95:115])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "!!"), (4, _words(9, 20))], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(docs, benchmark).collect()}
    if docs.head(1):
        assert set(found) == {(1, 1), (2, 1), (3, 1)} and found[1, 1] == 0 < found[3, 1]
    else:
        assert not found


def test_bit_parallel_distance_equals_plain_table():
    draw = random.Random(5)
    for _ in range(300):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(1, 20))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row = (old := row) and [i]
            for j, b in enumerate(text, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (a != b)))
        found = decontamination.nearest(decontamination.letter_masks(item), len(item), text, len(item))
        assert (found[0] if found else len(item)) == min(row)


def _items_in(text: str, items: list[str]) -> set[int]:
    batch = pa.RecordBatch.from_pydict({"id": [1], "text": [text]})
    return {k for out in decontamination._finder(list(enumerate(items)), pa.int64())([batch]) for k in out.column("item").to_pylist()}


def test_items_cut_at_the_start_of_a_text_are_found():
    item = " ".join(LONG.split()[:20])
    assert _items_in(item[1:] + " and more", [item]) == _items_in("more and " + item[:-1], [item]) == {0}


def test_repeated_phrases_hide_no_item():
    parts = [c * 12 for c in "abpcdpefg"]  # as long as the pieces that are searched
    edited = [part[:6] + "_" + part[7:] if i < 5 else part for i, part in enumerate(parts)]
    assert _items_in("some text " + "".join(edited), ["".join(parts)]) == {0}


def test_short_items_are_whole_words(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 3)  # an item or two at a time
    docs = spark.createDataFrame([(1, "Yesterday, eyes"), (2, "Eyes? Yes!"), (3, "yes"), (4, "no, yes no")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "Yes."), (2, "no"), (3, "yes: no")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()} == {(2, 1), (3, 1), (4, 1), (4, 2), (4, 3)}


def test_found_items_equal_those_of_the_plain_distance():
    draw, found = random.Random(8), 0
    for _ in range(1500):
        phrase = "".join(draw.choice("abcd") for _ in range(12))
        item = "".join(draw.choice([phrase, draw.choice("abcd") * 2, "cab", "dda"]) for _ in range(draw.randint(4, 12)))
        text = list(item)
        for _ in range(draw.randint(0, int(len(item) * decontamination.EDITS) + 1)):
            text[draw.randrange(min(len(text), draw.choice([8, 1000])))] = draw.choice(["", "a", "b", "cd"])
        text = "".join(draw.choice("abcd") for _ in range(draw.choice([0, 0, 5, 40]))) + "".join(text) + phrase * draw.randint(0, 2)
        there = decontamination.nearest(decontamination.letter_masks(item), len(item), text, int(len(item) * decontamination.EDITS))
        if len(item) * decontamination.EDITS < 1:  # short items are whole words
            there = f" {item} " in f" {text} "
        assert _items_in(text, [item]) == ({0} if there else set())
        found += bool(there)
    assert 300 < found < 1500


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"l{i:03}", _words(i, 5)) for i in range(230)]
    assert language_id.train(spark.createDataFrame(rows, "id int, lang string, text string")).languages == [lang for _, lang, _ in rows]


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 100, 0.05), (3, 200, 0.05), (9, 50, 0.3)]:
        assert math.isclose(quality_rules.binomial_tail(k, n, p), sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_mix_targets_and_limits(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert all(r.taken <= 2 * r.size for r in mixed)
    for size, target in {(r.source_size, r.target) for r in mixed}:
        assert target <= 2 * size
        assert abs(sum(r.taken for r in mixed if (r.source_size, r.target) == (size, target)) - target) <= 7


def test_random_strings_are_told_from_identifiers(spark):
    docs = spark.createDataFrame([(i, _words(i, 50) + " configuration_directory maximum_connection_count") for i in range(50)], "doc_id int, text string")
    made_up = "é key Zq8vK2xT7mWp4RjL9sYb3NcD, then secret: 'abcdefgh' and configuration_directory"
    found = secrets.find_secrets(spark.createDataFrame([(1, made_up)], "doc_id int, text string"), secrets.labelled_strings(docs)).first().secrets
    assert [(s.kind, s.start, s.end) for s in found] == [("random", 6, 30), ("assign", 37, 54)]


def test_token_shard_is_searchable(tmp_path):
    tokens = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    token_shards.write_shard(str(tmp_path / "t"), np.array([7]), np.array([5000]), tokens)
    shard = token_shards.read_shard(str(tmp_path / "t"))
    assert (shard.tokens() == tokens).all() and shard.token(1234) == tokens[1234]
    assert (shard.occurrences(17) == np.flatnonzero(tokens == 17)).all() and shard.count(17) == (tokens == 17).sum()
    assert shard.matrices[0].count(5, 100, 3000) == (tokens[100:3000] == 5).sum()


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/é b", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000)], "page_id int, url string, html string")
    index = warc.write_bundles(pages, str(tmp_path))
    back = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_bundles(index).collect()}
    assert back == {1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 3_000_000)}
    row = index.where("page_id = 2").first()
    assert warc.read_record(row.bundle, row.frame_offset, row.record_offset, row.record_bytes).endswith("<p>ü</p>\r\n\r\n".encode())
    assert warc.read_bundles(warc.write_bundles(pages.limit(0), str(tmp_path))).count() == 0


def test_tool_calls_are_ordered_and_checked(spark):
    calls = [("c", "a", 1, "add", '{"y": 2, "x": 1}', []), ("c", "b", 2, "add", '{"x": "1"}', ["a"]), ("c", "d", 3, "add", "no", ["e"]), ("c", "e", 4, "none", "{}", ["d"])]
    calls = spark.createDataFrame(calls, "conversation string, call_id string, position int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", "a", "3"), ("c", "b", "4"), ("c", "b", "5")], "conversation string, call_id string, output string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert got["a"].valid and got["a"].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert (got["b"].level, got["b"].errors) == (1, ["missing y", "x is no integer", "several results"])
    assert got["d"].level is None and "arguments are no JSON object" in got["d"].errors and "unknown tool" in got["e"].errors
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
    assert [r.errors for r in tool_calls.link_tool_calls(calls.limit(0), results, schemas).collect()] == [["no call"]] * 3


def test_results_without_a_call_are_kept(spark):
    calls = spark.createDataFrame([("c", "a", 1, "now", "{}", [])], "conversation string, call_id string, position int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", "a", "3"), ("c", "z", "4"), ("c", "z", "5"), ("d", "a", "6"), ("c", None, "7")], "conversation string, call_id string, output string")
    schemas = spark.createDataFrame([("now", "zone", "string", False)], "name string, parameter string, type string, required boolean")
    got = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert [r.call_id for r in got if r.valid] == ["a"]
    assert sorted((r.record[-3], r.errors) for r in got if not r.valid) == [(x, ["no call"]) for x in "4567"]
