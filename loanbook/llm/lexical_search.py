"""Rank documents for many text queries by the words they share.

A document's score is a sum over the query's words in it; rare words count
more, repeated ones less and less, and long documents a little less.  Each
task groups its documents, for one query at a time, by the set of query words
that they hold: a bitmap per word marks the documents with it, and the marks
of all words form a document's mask.  No document can score more than the highest scores of its
mask's words, so masks are visited from the highest such limit down, until it
lies below the score that a document needs to be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.tables import documents, stored

BEST = 50
#: Queries are searched in blocks of about this many bytes, one pass over the documents each.
BLOCK_BYTES = 1_000_000
#: The tasks' best documents of a query are first merged in so many parts.
PARTS = 256

#: Letters and digits, A-Z in lower case; all other ASCII characters part terms, all beyond ASCII belong to them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

Query = tuple[object, list[int]]


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _postings(known: dict[bytes, int]):
    """Per document: its number of terms, and which ``known`` ones it holds how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, numbers, counts = [], [0], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                lengths.append(len(found))
                for term, n in Counter(found).items():
                    if term in known:
                        numbers.append(known[term])
                        counts.append(n)
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind)) for values, kind in ((numbers, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], names=["id", "n_terms", "terms", "counts"])

    return find


def masks(documents_of: list[np.ndarray], n: int) -> np.ndarray:
    """One row of bits per document: bit ``j`` tells whether ``documents_of[j]`` names it."""
    bits = np.zeros((n, max(1, -(-len(documents_of) // 64))), np.uint64)
    for j, found in enumerate(documents_of):
        bits[found, j // 64] |= np.uint64(1 << j % 64)
    return bits


def groups(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document of each distinct mask, and the mask's number for every document."""
    first, number = np.unique(bits[:, 0], return_index=True, return_inverse=True)[1:]
    for column in bits.T[1:]:
        more = np.unique(column, return_inverse=True)[1]
        first, number = np.unique(number * (more.max(initial=0) + 1) + more, return_index=True, return_inverse=True)[1:]
    return first, number


class Postings:
    """The terms of a batch of documents with what each adds to a score, by term and by document."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_documents: int, n_terms: int):
        lists, length = batch.column("terms"), batch.column("n_terms").to_numpy()
        self.n = len(lists)
        self.ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
        self.terms, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        document = np.repeat(np.arange(self.n), np.diff(self.ends))
        size = 100 - 50 + 50 * length * n_documents // max(1, n_terms)
        self.scores = weights[self.terms] * (1_000_000_000 * count // (1000 * count + 20 * size[document]))
        order = np.argsort(self.terms, kind="stable")
        self.by_term, self.documents = self.terms[order], document[order]
        self.starts = np.searchsorted(self.by_term, np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.scores)

    def documents_with(self, term: int) -> np.ndarray:
        return self.documents[self.starts[term] : self.starts[term + 1]]

    def score(self, found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of some documents; ``wanted`` is 1 for the query's terms and 0 for others."""
        lengths = self.ends[found + 1] - self.ends[found]
        stops = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(self.ends[found] - stops + lengths, lengths)
        sums = np.concatenate([[0], np.cumsum(self.scores[at] * wanted[self.terms[at]])])
        return sums[stops] - sums[stops - lengths]

    def best(self, query: list[int], order: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` highest-scoring documents with at least ``least``, equal scores by ``order``, and their scores."""
        bits = masks([self.documents_with(term) for term in query], self.n)
        first, number = groups(bits)
        marks = np.stack([bits[first, j // 64] >> np.uint64(j % 64) & np.uint64(1) for j in range(len(query))]).astype(np.int64)
        limits = self.highest[query] @ marks
        by_limit = np.argsort(-limits, kind="stable")
        members = np.argsort(number, kind="stable")
        starts = np.searchsorted(number[members], np.arange(len(first) + 1))
        sizes = np.cumsum((starts[1:] - starts[:-1])[by_limit])
        wanted = np.zeros(len(self.highest), np.int64)
        wanted[query] = 1
        found, scores, done, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, most
        while done < len(by_limit) and limits[by_limit[done]] >= least:
            # The next masks that together hold about `step` documents.
            stop = int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + step)) + 1
            more = np.concatenate([members[starts[g] : starts[g + 1]] for g in by_limit[done:stop]])
            found, scores = np.concatenate([found, more]), np.concatenate([scores, self.score(more, wanted)])
            kept = np.lexsort([order[found], -scores])[:most]
            found, scores = found[kept], scores[kept]
            if len(found) == most:
                least = max(least, int(scores[-1]))
            done, step = stop, 2 * step
        return found[scores >= least], scores[scores >= least]


def _best(queries: list[Query], weights: np.ndarray, n_documents: int, n_terms: int, most: int):
    """The best documents of each query among a task's documents, and a few more with equal scores."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, kept = [1] * len(queries), [[] for _ in queries]
        id_type = pa.null()
        for batch in batches:
            ids = batch.column("id")
            id_type = ids.type
            order = np.empty(len(ids), np.int64)
            order[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            postings = Postings(batch, weights, n_documents, n_terms)
            for k, (_, query) in enumerate(queries):
                found, scores = postings.best(query, order, least[k], most)
                if len(found):
                    both = sorted(kept[k] + list(zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())), key=lambda pair: -pair[0])
                    if len(both) >= most:
                        least[k] = both[most - 1][0]
                    kept[k] = [pair for pair in both if pair[0] >= least[k]]
        rows = [(k, *pair) for k, pairs in enumerate(kept) for pair in pairs]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), id_type))]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "score", "id"])

    return find


def _search_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], most: int) -> DataFrame:
    """``(query, score, id)`` of the best documents; ``query`` counts the block's queries from 0."""
    known = {term: k for k, term in enumerate(dict.fromkeys(term for _, found in block for term in found))}
    found = stored(docs.mapInArrow(_postings(known), f"id {dict(docs.dtypes)['id']}, n_terms bigint, terms array<int>, counts array<bigint>"), "postings")
    n_documents, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [(key, [known[term] for term in dict.fromkeys(words)]) for key, words in block]
    best = found.select("id", "n_terms", "terms", "counts").mapInArrow(_best(queries, weights, n_documents, n_terms, most), f"query int, score bigint, id {dict(docs.dtypes)['id']}")
    rank = F.row_number().over(Window.partitionBy("query", "part").orderBy(F.desc("score"), "id"))
    return best.withColumn("part", F.spark_partition_id() % PARTS).withColumn("rank", rank).where(F.col("rank") <= most).select("query", "score", "id")


def rank_documents(
    docs: DataFrame, queries: DataFrame, most: int = BEST, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """``(query_col, rank, id_col, score)``: the ``most`` documents with the highest scores above 0 for each query.

    Equal scores rank by ascending id, a NULL id first.  Each row of
    ``docs`` and of ``queries`` counts on its own, also if its id is NULL or
    repeated; texts that are NULL or without letters and digits match nothing.
    Queries are read in blocks of bounded size, so more of them need more
    passes, not more memory."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("key"), F.col(query_text_col).alias("text"))
    key_type = dict(asked.dtypes)["key"]
    out, block, size = None, [], 0
    for row in [*asked.toLocalIterator(), None]:
        if block and (row is None or size > BLOCK_BYTES):
            keys = docs.sparkSession.createDataFrame([(k, key) for k, (key, _) in enumerate(block)], f"query int, key {key_type}")
            best = _search_block(source, block, most)
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
            ranked = best.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(keys), "query").select("key", "rank", "id", "score")
            out, block, size = ranked if out is None else out.union(stored(ranked, "ranked")), [], 0
        if row is not None and (found := terms(row["text"])):
            block.append((row["key"], found))
            size += sum(map(len, found))
    if out is None:
        out = docs.sparkSession.createDataFrame([], f"key {key_type}, rank int, id {dict(source.dtypes)['id']}, score bigint")
    return out.select(F.col("key").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
