"""Align the tokens of two tokenizers on the same texts.

One tokenizer is a byte-level BPE, the other splits into pieces with byte
fallback.  Both report the span of text that each token covers.  In words of
ASCII letters these spans are exact; elsewhere several tokens may share the bytes
of one character, so the tokens' own bytes give the exact places.  Byte
offsets where tokens of both end cut a text into groups, and the two tokens
that end there are linked.

Of two tokens that end together, one's bytes end with the other's.  This
limits the pairs that can ever be linked to about the total length of both
vocabularies, so corpus-wide counts of pairs fit into every task.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanbook.llm.byte_tokens import CUT, SPACE, byte_letters
from loanbook.llm.remembered import Remembered
from loanbook.llm.tables import documents, stored

MOST_PARTS = 200_000
#: Where a document's two counts of tokens are added up in one number.
SHIFT = 40


def linkable_pairs(first: dict[int, bytes], second: dict[int, bytes]) -> list[tuple[int, int]]:
    """All pairs of a token of each vocabulary that can end at one place, in a fixed order."""
    by_bytes: dict[bytes, list[int]] = {}
    for b, data in second.items():
        by_bytes.setdefault(data, []).append(b)
    pairs = {(a, b) for a, data in first.items() for k in range(len(data)) for b in by_bytes.get(data[k:], ())}
    by_bytes = {}
    for a, data in first.items():
        by_bytes.setdefault(data, []).append(a)
    pairs.update((a, b) for b, data in second.items() for k in range(len(data)) for a in by_bytes.get(data[k:], ()))
    return sorted(pairs)


class Aligner:
    """Groups and links of texts; each distinct part between spaces is aligned once."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first, self.second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.first.encode_special_tokens = True
        self.model = self.first.model
        letters, pieces = byte_letters(), self.second
        special = self.first.get_added_tokens_decoder()
        self.first_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in self.first.get_vocab().items() if i not in special}
        names = {i: pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))}
        self.second_bytes = {i: bytes([int(t[3:-1], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in names.items()}
        self.pairs = linkable_pairs(self.first_bytes, self.second_bytes)
        self.numbers = {pair: k for k, pair in enumerate(self.pairs)}
        # A piece with a space behind another character would join two parts.
        self.separable = not any("▁" in t.lstrip("▁") for t in names.values())
        self.known = Remembered(self._align, MOST_PARTS)

    def _align(self, part: str) -> tuple[str, int, bytes]:
        """Groups, numbers of tokens and links of a space and ``part``; empty if a tokenizer changes the text."""
        spans = self.second.encode(part, return_type="proto").pieces
        if part.isascii() and part.isalpha():
            found = self.model.tokenize(SPACE + part)
            # The written space is one character of two bytes, a real one has one byte; the other tokenizer adds its own.
            a, b = [(t.id, t.offsets[1] - 1) for t in found], [(s.id, s.end + 1) for s in spans]
        else:
            ids_a, ids_b = self.first.encode(" " + part, add_special_tokens=False).ids, [s.id for s in spans]
            parts_a, parts_b = [self.first_bytes[i] for i in ids_a], [self.second_bytes.get(i, b"") for i in ids_b]
            if not b"".join(parts_a) == b"".join(parts_b) == (" " + part).encode():
                return "", 0, b""
            a, b = list(zip(ids_a, accumulate(map(len, parts_a)))), list(zip(ids_b, accumulate(map(len, parts_b))))
        groups, links, k, group_a, group_b = [], [], 0, "", ""
        for i, end in a:
            group_a = f"{group_a},{i}" if group_a else str(i)
            while k < len(b) and b[k][1] <= end:
                j, stop = b[k]
                group_b = f"{group_b},{j}" if group_b else str(j)
                k += 1
                if stop == end:
                    groups.append(f"{group_a}|{group_b}")
                    links.append(self.numbers[i, j])
                    group_a = group_b = ""
        return ";".join(groups), len(a) | len(b) << SHIFT, struct.pack(f"<{len(links)}i", *links)

    def align(self, text: str) -> tuple[int, int, str, bytes]:
        """Tokens of both tokenizers, groups and links of a space and ``text``."""
        parts = CUT.split(text) if self.separable else [text]
        groups, counts, links = zip(*map(self.known.__getitem__, parts)) if text else ((), (), ())
        if not all(counts):
            return 0, 0, "", b""
        total = sum(counts)
        return total & (1 << SHIFT) - 1, total >> SHIFT, ";".join(groups), b"".join(links)


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner for two vocabulary files."""
    key = byte_file, piece_file
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_a, n_b, groups, links)`` for every row of ``docs``.

    ``groups`` lists the ids of both tokenizers between shared token ends, as
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds one little-endian 32-bit number per group, the place of
    its last two tokens in :func:`linkable_pairs`.  Both tokenizers read the
    text behind one space.  Texts that are NULL or empty, or that a tokenizer
    changes, have no tokens."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = aligner(byte_file, piece_file)
        for batch in batches:
            found = [work.align(text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_a", "n_b", "groups", "links"])

    schema = f"id {dict(source.dtypes)['id']}, n_a bigint, n_b bigint, groups string, links binary"
    return source.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for links in batch.column("links"):
            found = np.bincount(np.frombuffer(links.as_buffer(), "<i4"), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], names=["pair", "n_links"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n_links)``: how often each pair is linked in all documents.

    Tasks add up their links first; at most one row per linkable pair is left."""
    return aligned.select("links").mapInArrow(_count_links, "pair bigint, n_links bigint").groupBy("pair").agg(F.sum("n_links").alias("n_links"))


def rate_links(aligned: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the stored result of :func:`align_tokenizers`.

    A link's count is how often its pair is linked in all documents; ``n_best``
    counts the links with the highest count of their second token, ties included."""
    counted = link_counts(aligned).toArrow()  # bounded by both vocabularies, whatever the corpus
    counts, second = np.zeros(len(pairs), np.int64), np.array([b for _, b in pairs], np.int64)
    counts[counted["pair"].to_numpy()] = counted["n_links"].to_numpy()
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[second]))
    columns = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            found = [np.frombuffer(links.as_buffer(), "<i4") for links in batch.column("links")]
            sums = [[len(x) for x in found], [int(best[x].sum()) for x in found], [int(counts[x].sum()) for x in found]]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), *(pa.array(s, pa.int64()) for s in sums)], names=[*columns, "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name != "links")
    return aligned.mapInArrow(rate, f"{kept}, n_links bigint, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links of the byte-level and the piece tokenizer in every document, with a digest of its groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokenizers(documents(spark, tables_dir), *files).withColumn("groups_sha256", digest).drop("groups")
    rated = rate_links(stored(aligned, "aligned"), aligner(*files).pairs)
    return rated.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
