"""Token ids in compressed shards that can be searched without unpacking.

A shard holds the tokens of consecutive documents as a wavelet matrix (Claude,
Navarro and Ordonez, 2015): one plane of bits per bit of a token id, each
plane ordered by the bits above it.  With a running count of ones, a token can be read,
counted in any range, and its occurrences listed, in one step per plane.  A shard
has one matrix per block of a million tokens, which fits into a processor's cache.
"""

from __future__ import annotations

import json
import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from loanbook.llm import files
from loanbook.llm.remembered import Remembered
from loanbook.llm.tables import documents, stored
from loanbook.llm.words import slices
from loanbook.workspace import shared_work_dir

END_OF_TEXT = 1
SHARD_TOKENS = 8_000_000
MATRIX_TOKENS = 1 << 20
BLOCK = 512  # bits between two running counts
MAGIC = b"WAVTOK1\n"
MOST_CACHED_WORDS = 500_000
PUNCTUATION = string.punctuation.encode()


class WaveletMatrix:
    """Bit planes from the highest bit down; ``zeros`` counts the zero bits of each."""

    def __init__(self, n: int, planes: list[np.ndarray], zeros: list[int]):
        self.n, self.planes, self.zeros = n, planes, zeros
        ones = [np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK // 8), dtype=np.int64) if len(p) else np.zeros(0, np.int64) for p in planes]
        self.before = [np.concatenate([[0], np.cumsum(o)]) for o in ones]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(tokens.max(initial=0)).bit_length())
        planes, zeros = [], []
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for shift in range(bits - 1, -1, -1):
            ones = (tokens & tokens.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            low = np.compress(~ones, tokens)
            zeros.append(len(low))
            tokens = np.concatenate([low, np.compress(ones, tokens)])
        return cls(len(tokens), planes, zeros)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, plane = i // BLOCK, self.planes[level]
        part = np.unpackbits(plane[block * BLOCK // 8 : (i + 7) // 8], bitorder="little")[: i - block * BLOCK]
        return int(self.before[level][block]) + int(part.sum())

    def token(self, i: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            one = plane[i // 8] >> i % 8 & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if one else i - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order puts the occurrences of ``token`` in ``[start, end)``."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def occurrences(self, token: int) -> np.ndarray:
        """Ascending positions of ``token``."""
        at = np.arange(*self._range(token, 0, self.n))
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            one = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(ones)[at - self.zeros[level]] if one else np.flatnonzero(~ones)[at]
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[level]]
            above[ones] = out[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = above
        return out


class TokenShard:
    """The tokens of a shard's documents, searched over its matrices of ``MATRIX_TOKENS`` tokens each."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, matrices: list[WaveletMatrix]):
        self.ids, self.lengths, self.matrices = ids, lengths, matrices

    def token(self, i: int) -> int:
        return self.matrices[i // MATRIX_TOKENS].token(i % MATRIX_TOKENS)

    def count(self, token: int) -> int:
        return sum(m.count(token) for m in self.matrices)

    def occurrences(self, token: int) -> np.ndarray:
        return np.concatenate([m.occurrences(token) + k * MATRIX_TOKENS for k, m in enumerate(self.matrices)])

    def tokens(self) -> np.ndarray:
        return np.concatenate([m.tokens().astype("<u4") for m in self.matrices])


def write_shard(uri: str, ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> None:
    """Magic, header length, JSON header with the parts' sizes, then each part as a Zstandard frame."""
    matrices = [WaveletMatrix.of(tokens[at : at + MATRIX_TOKENS]) for at in range(0, len(tokens), MATRIX_TOKENS)]
    pack = zstandard.ZstdCompressor(level=1).compress
    parts = [[pack(x.tobytes()) for x in planes] for planes in ((ids.astype("<i8"), lengths.astype("<i8")), *(m.planes for m in matrices))]
    sizes = [[len(p) for p in group] for group in parts]
    head = json.dumps({"documents": sizes[0], "matrices": [{"tokens": m.n, "zeros": m.zeros, "parts": n} for m, n in zip(matrices, sizes[1:])]}).encode()
    with files.create(uri) as out:
        out.write(MAGIC + struct.pack("<I", len(head)) + head)
        for part in sum(parts, []):
            out.write(part)


def read_shard(uri: str) -> TokenShard:
    with files.read(uri) as source:
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is no token shard")
        head = json.loads(source.read(struct.unpack("<I", source.read(4))[0]))
        part = lambda n, kind: np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(n)), kind)
        ids, lengths = (part(n, "<i8") for n in head["documents"])
        return TokenShard(ids, lengths, [WaveletMatrix(m["tokens"], [part(n, np.uint8) for n in m["parts"]], m["zeros"]) for m in head["matrices"]])


class WordTokenizer:
    """Little-endian 32-bit token ids of texts, without special tokens.

    The tokenizer must drop white space, so that a text's ids are those of its words; each word is encoded once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known = Remembered(self._word, MOST_CACHED_WORDS)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters are one word of the model
            ids = [token.id for token in self.model.tokenize(word.lower().decode())]
        elif (letters := word.rstrip(PUNCTUATION)).isalpha():  # marks after a word are tokens of their own
            return self.known[letters] + self.known[word[len(letters) :]]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        for _, _, texts in slices(column, 4 << 20, 1 << 16):
            data, offsets = texts.data.tobytes(), texts.offsets.tolist()
            for a, b in zip(offsets, offsets[1:]):
                yield b"".join(map(self.known.__getitem__, data[a:b].split()))


_tokenizers: dict[str, WordTokenizer] = {}


def write_token_shards(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the tokens of all documents to shards under ``folder``, in ascending order of integer ids.

    Each document ends with ``END_OF_TEXT``; a NULL text has only that.  Rows
    with one id stay side by side, NULL ids come first (stored as the smallest integer).  Returns the stored
    list of shards: file, position, documents and tokens."""
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_file)
        if tokenizer is None:
            tokenizer = _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
        ids, parts, size, shard = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            uri = files.new_file(folder, ".tokens")
            write_shard(uri, np.array(ids, np.int64), np.array([len(p) // 4 for p in parts]), np.frombuffer(b"".join(parts), "<u4"))
            row = {"file": uri, "part": TaskContext.get().partitionId(), "shard": shard, "documents": len(ids), "tokens": size}
            return pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("part", pa.int32()), ("shard", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for key, tokens in zip(batch.column("id").fill_null(-(2**63)).to_pylist(), tokenizer.encode(batch.column("text"))):
                ids.append(key)
                parts.append(tokens + end)
                size += len(parts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield flush()
                    ids, parts, size, shard = [], [], 0, shard + 1
        if ids:
            yield flush()

    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, "file string, part int, shard int, documents bigint, tokens bigint"), "shards")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            shard = read_shard(uri)
            ids, lengths, ends = shard.ids, shard.lengths, np.cumsum(shard.lengths)
            data = memoryview(shard.tokens().tobytes())
            sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            columns = [pa.array(ids, mask=ids == -(2**63)), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids_crc32"])


def describe_token_shards(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, n_tokens, ids_crc32)`` of every document, read from the shard files.

    ``start`` counts the tokens of all documents before it."""
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = stored(shards.withColumn("start", F.coalesce(F.sum("tokens").over(order), F.lit(0))), "starts")
    spread = placed.select("file", "start").repartition(max(1, min(placed.count(), 100_000)), "file")
    return spread.mapInArrow(_describe, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_col)


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token shards of ``docs`` to the shared folder and describe them."""
    return describe_token_shards(write_token_shards(docs, shared_work_dir(docs.sparkSession, "tokens"), tokenizer_file))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ranges and checksums of all documents, from their shards."""
    return tokenized(documents(spark, tables_dir), default_tokenizer())
