"""Byte-level BPE token ids, word by word.

A byte-level tokenizer splits texts into words before it merges bytes, and a
space belongs to the word behind it.  Texts can therefore be cut before each
space that follows another character than white space.  Of many texts
together, each distinct part and each distinct word in these is encoded once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanbook.llm.remembered import Remembered
from loanbook.llm.words import slices

#: A space between two parts of a text; a space at the end of the text stays with the last part.
CUT = re.compile(r" (?<=\S )(?=.)", re.DOTALL)
SPACE = "Ġ"  # how byte-level vocabularies write a space
MOST_FIRST_PARTS = 100_000
LONGEST_KEPT = 100  # characters; a text without spaces is a first part too
#: Bytes of the texts that are encoded together.
TOGETHER = 32 << 20
TEXTS_AT_ONCE = 500

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: How a byte-level tokenizer splits texts of Latin letters, digits and ASCII marks into words.
WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LATIN}]+| ?[0-9]+| ?[{re.escape(punctuation)}]+|\s+(?!\S)|\s+")
WORDS_AT_ONCE = 32
#: Ends each word; the model gets it as the byte 0xFF, which no UTF-8 text has, so no token spans two words.
END = "\0"


def byte_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    A visible byte is written as the character of its number, all others in turn as characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined to about ``TOGETHER`` bytes."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        if some and sum(b.nbytes for b in some) + batch.nbytes > TOGETHER:
            yield pa.concat_batches(some)
            some = []
        some.append(batch)
    if some:
        yield pa.concat_batches(some)


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths`` values from each of ``starts`` on, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class ByteTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.first = Remembered(self._whole, MOST_FIRST_PARTS)
        self.letters = np.zeros(256, "<u2")
        for letter, byte in byte_letters().items():
            self.letters[byte] = ord(letter)
        self.letters[ord(END)] = self.letters[0xFF]
        self.end = self.model.token_to_id(chr(self.letters[0xFF]))
        special = {token.content[0] for token in self.tokenizer.get_added_tokens_decoder().values()}
        marks = re.escape("".join(mark for mark in punctuation if mark not in special))
        self.plain = rf"\A[{LATIN}0-9{marks}\t\n\r]*[{LATIN}0-9{marks}]\z"

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, and where those of each word start and how many they are."""
        groups = ((END.join(words[i : i + WORDS_AT_ONCE]) + END).encode() for i in range(0, len(words), WORDS_AT_ONCE))
        written = (self.letters[np.frombuffer(group, np.uint8)].tobytes().decode("utf-16-le") for group in groups)
        tokens = np.fromiter(map(attrgetter("id"), chain.from_iterable(map(self.model.tokenize, written))), "<u4")
        ends = np.flatnonzero(tokens == self.end)
        starts = np.concatenate([[0], ends + 1])[:-1]
        return tokens, starts, ends - starts

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for parts that follow a space; one whose ids depend on what follows has no tokens.

        Parts with other characters than ``WORD`` knows go through the whole tokenizer."""
        plain = pc.match_substring_regex(parts, self.plain).to_numpy(zero_copy_only=False)
        some = parts.filter(pa.array(plain))
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), pa.scalar(" ", some.type))[0].as_py()
        numbers: dict[str, int] = defaultdict(count().__next__)
        words = np.fromiter(map(numbers.__getitem__, WORD.findall(" " + text if len(some) else "")), np.int64)
        tokens, starts, lengths = self._words(list(numbers))
        spaced = np.array([word[0] == " " for word in numbers], bool)
        tokens, lengths = runs(tokens, starts[words], lengths[words]), lengths[words]
        others = [b"" if not part or part[-1].isspace() else self._whole(" " + part) for part in parts.filter(pa.array(~plain)).to_pylist()]
        found = np.zeros(len(parts), np.int64)
        found[plain] = np.add.reduceat(lengths, np.flatnonzero(spaced[words])) if len(some) else 0
        found[~plain] = [len(ids) // 4 for ids in others]
        starts = np.zeros(len(parts), np.int64)
        starts[plain] = np.cumsum(found[plain]) - found[plain]
        starts[~plain] = len(tokens) + np.cumsum(found[~plain]) - found[~plain]
        return np.concatenate([tokens, np.frombuffer(b"".join(others), "<u4")]), starts, found

    def _joined(self, texts: pa.Array) -> Iterator[bytes | None]:
        """Ids of texts cut at spaces; None if a part before the last one depends on what follows."""
        offsets, parts = texts.offsets.to_numpy(), texts.flatten()
        first = np.zeros(len(parts), bool)
        first[offsets[:-1]] = True
        firsts = parts.filter(pa.array(first)).to_pylist()
        rest = parts.filter(pa.array(~first)).dictionary_encode()
        numbers, ends = rest.indices.to_numpy(), offsets - np.arange(len(offsets))
        tokens, starts, lengths = self._parts(rest.dictionary)
        for i in range(0, len(firsts), TEXTS_AT_ONCE):
            cuts = ends[i : i + TEXTS_AT_ONCE + 1]
            some = numbers[cuts[0] : cuts[-1]]
            cuts = cuts - cuts[0]
            sizes = lengths[some]
            data = runs(tokens, starts[some], sizes).tobytes()
            places = 4 * np.concatenate([[0], np.cumsum(sizes)])[cuts]
            unsure = np.concatenate([[0], np.cumsum(sizes == 0)])[cuts]
            for head, a, b, n, start, end in zip(firsts[i:], places.tolist(), places[1:].tolist(), np.diff(unsure).tolist(), cuts.tolist(), cuts[1:].tolist()):
                last = b""
                if n and not sizes[end - 1]:
                    last, n = self._whole(" " + rest.dictionary[int(some[end - 1])].as_py()), n - 1
                if n or start < end and (not head or head[-1].isspace()):
                    yield None
                else:
                    yield (self.first[head] if len(head) <= LONGEST_KEPT else self._whole(head)) + data[a:b] + last

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL reads as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        for start, end, _ in slices(column, TOGETHER, max(1, len(column))):
            texts = column.slice(start, end - start)
            found = list(self._joined(pc.split_pattern(texts, " ")))
            again = [i for i, ids in enumerate(found) if ids is None]  # several white spaces in a row belong together
            if again:
                cut = pa.array([CUT.split(texts[i].as_py()) for i in again], pa.list_(pa.large_string()))
                for i, ids in zip(again, self._joined(cut)):
                    found[i] = ids
            yield from found
