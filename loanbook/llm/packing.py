"""Pack documents into training sequences of equal length.

A document's tokens are cut into full windows; what is left of each goes to a
pool.  Karmarkar and Karp's differencing, in its form for many subsets,
divides the pool into windows with near-equal sums: it keeps merging the two
partial partitions with the largest differences, the fullest window of one
with the emptiest of the other.  What exceeds a window's capacity is cut off and fills
the gaps of others; where no gap is left, the number of windows rises.  Such
added windows have lengths that are powers of two, so that nothing is padded.
"""

from __future__ import annotations

import heapq
import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.byte_tokens import ByteTokenizer, together
from loanbook.llm.tables import documents, stored

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Pieces that are divided at once.
POOL = 2048


class Piece(NamedTuple):
    """``length`` tokens of a document, from its token ``start`` on."""

    document: object
    tokens: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(start=self.start + length, length=self.length - length)


def near_equal(sizes: list[int], k: int) -> list[list[int]]:
    """Divide the items into ``k`` windows with near-equal sums; returns each window's item numbers.

    A partial partition is a row of ``k`` ascending sums; the items of each
    window form a chain (first, last, and the next one of each item)."""
    if not sizes:
        return [[] for _ in range(k)]
    following = np.full(len(sizes), -1)
    heap: list = [(-size, i, None) for i, size in enumerate(sizes)]
    heapq.heapify(heap)

    def windows(i: int, found):
        if found is None:  # one item in the last window
            found = np.zeros(k, np.int64), np.full(k, -1), np.full(k, -1)
            found[0][-1], found[1][-1], found[2][-1] = sizes[i], i, i
        return found

    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, j, b = heapq.heappop(heap)
        sums, first, last = windows(i, a)
        more, first_b, last_b = (x[::-1] for x in windows(j, b))
        both = (first >= 0) & (first_b >= 0)
        following[last[both]] = first_b[both]
        sums = sums + more
        order = np.argsort(sums, kind="stable")
        merged = sums[order], np.where(first >= 0, first, first_b)[order], np.where(last_b >= 0, last_b, last)[order]
        heapq.heappush(heap, (int(merged[0][0] - merged[0][-1]), i, merged))
    _, i, found = heap[0]
    result = []
    for item in windows(i, found)[1].tolist():
        result.append([])
        while item >= 0:
            result[-1].append(item)
            item = int(following[item])
    return result


def fill(pool: list[Piece], capacity: int = CAPACITY) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from the pool's pieces, and the pieces of the last tokens, fewer than ``capacity``."""
    k = sum(p.length for p in pool) // capacity
    if not k:
        return [], pool
    full, open_windows, loose = [], [], deque()
    for members in near_equal([p.length for p in pool], k):
        window = sorted((pool[i] for i in members), key=lambda p: -p.length)
        excess = sum(p.length for p in window) - capacity
        while excess > 0:
            kept, cut = window[0].cut(max(0, window[0].length - excess))
            window[:1] = [kept] if kept.length else []
            loose.append(cut)
            excess -= cut.length
        (open_windows if excess else full).append((window, -excess))
    for window, room in open_windows:
        while room:
            piece = loose.popleft()
            if piece.length > room:
                piece, rest = piece.cut(room)
                loose.appendleft(rest)
            window.append(piece)
            room -= piece.length
        full.append((window, 0))
    return [window for window, _ in full], list(loose)


def short_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows whose lengths are different powers of two, for fewer tokens than a full window."""
    left, result = deque(pieces), []
    total = sum(p.length for p in pieces)
    for bit in range(total.bit_length() - 1, -1, -1):
        room = total & 1 << bit
        if room:
            result.append([])
        while room:
            piece = left.popleft()
            if piece.length > room:
                piece, rest = piece.cut(room)
                left.appendleft(rest)
            result[-1].append(piece)
            room -= piece.length
    return result


_tokenizers: dict[str, ByteTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(sequence_id, tokens, pieces)``: one row per training sequence.

    ``tokens`` holds little-endian unsigned 32-bit ids; ``pieces`` lists the documents in the
    sequence in order, each with the piece's ``start`` in its document, its ``length``, its ``offset`` in the
    sequence, and all tokens of the document.  Every row of ``docs`` counts as
    a document of its own, also with a NULL or repeated id, and ends with
    ``END_OF_DOCUMENT``; a NULL or empty text has only that.  Each task packs
    its own documents, so no text is shuffled.  All lengths are
    ``CAPACITY``, but for a few of each task, which are lower powers of two."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_file)
        if tokenizer is None:
            tokenizer = _tokenizers[tokenizer_file] = ByteTokenizer(tokenizer_file)
        number = TaskContext.get().partitionId() << 32
        id_type = pa.null()

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            pieces = [p for window in windows for p in window]
            lengths = np.array([p.length for p in pieces], np.int64)
            counts = [len(window) for window in windows]
            ends = np.cumsum([0, *counts])
            before = np.cumsum(lengths) - lengths
            fields = {
                "id": pa.array([p.document for p in pieces], id_type),
                "start": pa.array([p.start for p in pieces], pa.int64()),
                "length": pa.array(lengths),
                "offset": pa.array(before - np.repeat(before[ends[:-1]], counts)),
                "doc_tokens": pa.array([len(p.tokens) // 4 for p in pieces], pa.int64()),
            }
            tokens = [b"".join(p.tokens[4 * p.start : 4 * (p.start + p.length)] for p in window) for window in windows]
            ids = np.arange(number, number + len(windows))
            number += len(windows)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(tokens, pa.binary()), lists], names=["sequence_id", "tokens", "pieces"])

        pool: list[Piece] = []
        full: list[list[Piece]] = []
        for batch in together(batches):
            id_type = batch.column("id").type
            for document, tokens in zip(batch.column("id").to_pylist(), tokenizer.encode(batch.column("text"))):
                tokens += end
                rest = Piece(document, tokens, 0, len(tokens) // 4)
                while rest.length >= CAPACITY:
                    window, rest = rest.cut(CAPACITY)
                    full.append([window])
                    if len(full) >= POOL:
                        yield rows(full)
                        full = []
                if rest.length:
                    pool.append(rest)
                if len(pool) >= POOL:
                    windows, pool = fill(pool)
                    full += windows
        windows, pool = fill(pool)
        full += windows + short_windows(pool)
        if full:
            yield rows(full)

    piece = f"struct<id: {dict(source.dtypes)['id']}, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>"
    return source.mapInArrow(pack, f"sequence_id bigint, tokens binary, pieces array<{piece}>")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents and list each document's pieces, with a checksum of the ids that the sequence holds there."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = stored(pack_documents(documents(spark, tables_dir), tokenizer_file), "sequences")
    found = sequences.select("sequence_id", "tokens", F.explode("pieces").alias("p"))
    ids = F.substr("tokens", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return found.select(F.col("p.id").alias("doc_id"), "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")
