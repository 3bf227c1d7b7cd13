"""Find benchmark items in documents, with a bounded number of edits.

Texts and items are compared in lower case with one space between runs of letters and digits.  An item of n
characters may differ by ``EDITS`` * n insertions, deletions and replacements.  Cut into one
piece more than that, at least one piece must appear unchanged (pigeonhole).
Items too short for an edit must appear as whole words: "yes" isn't found in "yesterday".
An Aho-Corasick automaton finds all pieces of all items in one pass over a
text, and Myers' bit-parallel algorithm computes the edit distance around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import documents, stored

EDITS = 0.08
#: Items are searched in blocks of about this many characters, one pass over the documents each.
BLOCK_CHARS = 4_000_000


def plain_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` consecutive pieces of nearly equal length, with their positions."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the bits of the positions where ``item`` has it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def nearest(masks: dict[str, int], n: int, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of an item of length ``n`` to any part of ``text``, and that part's end.

    None if it exceeds ``most``.  Myers (1999), with one big integer per column."""
    everything, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, distance, best = everything, 0, n, None
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        x = match | minus
        diagonal = ((match & plus) + plus ^ plus) | match
        up = minus | ~(diagonal | plus) & everything
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & everything, down << 1 & everything
        plus = down | ~(x | up) & everything
        minus = up & x
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


def _finder(items: list[tuple[object, str]], id_type: pa.DataType | None = None):
    """A function over batches of ``(id, text)`` that yields ``(id, item, distance, end)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = ahocorasick.Automaton(), []
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            edits = int(len(item) * EDITS)
            known.append((len(item), edits, letter_masks(item)))
            for at, piece in pieces(item, edits):
                places.setdefault(piece, []).append((k, at + len(piece)))
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("id"), batch.column("text")):
                best: dict[int, tuple[int, int]] = {}
                tried: set[tuple[int, int]] = set()
                text = text.as_py() or ""
                for last, found in automaton.iter(text):
                    for k, end in found:
                        n, edits, masks = known[k]
                        # Edits before the piece shift the start, also to before the text or so that the item ends behind it.
                        start = last + 1 - end
                        if k in best or start < -edits or start + n > len(text) + edits:
                            continue
                        if not edits and f"{text[max(0, start - 1) : start]}{text[last + 1 : last + 2]}".strip():
                            continue  # inside a longer word
                        # One window serves all hits that start in the same run of edits + 1 places, in any order.
                        run = start // (edits + 1)
                        if (k, run) in tried:
                            continue
                        tried.add((k, run))
                        first = run * (edits + 1)
                        low = max(0, first - edits)
                        if hit := nearest(masks, n, text[low : first + n + 2 * edits], edits):
                            best[k] = hit[0], low + hit[1]
                out += [(doc.as_py(), items[k][0], d, e) for k, (d, e) in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], batch.column("id").type), pa.array([r[1] for r in out], id_type), pa.array([r[2] for r in out], pa.int32()), pa.array([r[3] for r in out], pa.int64())],
                names=["id", "item", "distance", "ends_at"],
            )

    return find


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, item_col, distance, ends_at)``: one row per document and benchmark item in it.

    ``distance`` counts the edits at the first place where the item is found,
    ``ends_at`` is that place's end in the document's plain text.  NULL and empty texts and items
    without letters and digits match nothing.  Items are read in blocks of
    bounded size, so a large benchmark needs more passes, not more memory."""
    source = docs.select(F.col(id_col).alias("id"), plain_text(F.col(text_col)).alias("text"))
    id_type, item_type = dict(source.dtypes)["id"], dict(benchmark.dtypes)[item_col]
    schema = f"id {id_type}, item {item_type}, distance int, ends_at bigint"
    items = benchmark.select(F.col(item_col).alias("item"), F.trim(plain_text(F.col(item_text_col))).alias("text")).where("text <> ''")
    arrow_type = items.limit(0).toArrow().schema.field("item").type
    out, block, size = None, [], 0
    for row in [*items.toLocalIterator(), None]:
        if block and (row is None or size > BLOCK_CHARS):
            found = source.mapInArrow(_finder(block, arrow_type), schema)
            if row is not None:
                found = stored(found, "found")  # so that the driver holds one block only
            out, block, size = found if out is None else out.union(found), [], 0
        if row is not None:
            block.append((row["item"], row["text"]))
            size += len(row["text"])
    if out is None:
        out = docs.sparkSession.createDataFrame([], schema)
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "distance", "ends_at")


def without_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    Rows that share their id with a row that holds one are dropped too; rows without an id are kept."""
    found = stored(find_items(docs, benchmark, id_col, text_col).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_items(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
