"""Quality rules whose cut-offs are certified on labelled documents.

A rule rejects a text if one of its measures exceeds a cut-off.  The strictest
cut-off is wanted that still rejects few good documents.  For each stratum
(language) and measure, the cut-offs are tested from the most lenient to the
strictest on documents labelled good: an exact binomial test must show that the
share it rejects is at most ``FALSE_REJECTIONS`` per measure, and testing stops at
the first failure ("fixed sequence", which needs no correction within a
measure).  The error level is divided by the number of strata and measures
(Bonferroni), so that with 95% confidence all chosen cut-offs hold their limit
at once.  A stratum with too few labels to prove anything gets no cut-off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.tables import documents, stored
from loanbook.llm.words import lines, slices, windows, words

LEAST_WORDS, MOST_REPEATED = 50, 0.5
FALSE_REJECTIONS = 0.005
ERROR_LEVEL = 0.05
#: Measures (share of the text that looks bad), each with its cut-offs from the most lenient to the strictest.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines_per_100_words": "100 * n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "word_length": "word_chars / n_words",
}
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01),
    "duplicate_lines_per_100_words": (50.0, 20.0, 10.0, 7.0, 5.0, 3.0, 2.0, 1.0, 0.5, 0.2),
    "repeated_words": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.02),
    "word_length": (40.0, 30.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0, 9.0, 8.0),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _later_copies(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, how many of its hashes equal an earlier one of that text."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=n_texts)


def _repeated_words(hashes: np.ndarray, counts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per text, the words covered by a three-word window that the text holds twice or more."""
    runs, at = windows(hashes, counts, 3)
    keys = (text[at].astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(counts), np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[(twice & np.uint64(0xFFFF)).astype(np.int64)] = True
    at, keys = (x[maybe[(keys & np.uint64(0xFFFF)).astype(np.int64)]] for x in (at, keys))
    at = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at + k] = True
    return np.bincount(text[covered], minlength=len(counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in slices(batch.column("text")):
            n, found = len(texts), words(texts)
            total = lambda flags, offsets=texts.offsets: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            chars = (texts.data & 0xC0) != 0x80
            chars &= (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
            line_hashes, line_text = lines(texts)
            columns = [found.counts, total(chars), total(_SYMBOLS[texts.data]), _later_copies(line_hashes, line_text, n), _repeated_words(found.hashes, found.counts, found.text)]
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("stratum"), *(pa.array(c.astype(np.int64)) for c in columns)], names=["id", "stratum", *_COUNTS])


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``id, stratum`` and the counts of every text; a NULL text counts as empty."""
    source = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), F.col(text_col).alias("text"))
    return source.mapInArrow(_measure, f"id {dict(source.dtypes)['id']}, stratum string, " + ", ".join(f"{c} bigint" for c in _COUNTS))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most ``k`` of ``n`` draws succeed) at the success rate ``p``, exactly summed from its largest term; 1 if k >= n * p."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def certified_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality") -> DataFrame:
    """``(stratum, symbols_per_word, ...)``: the strictest proven cut-off of each measure, NULL if none.

    ``labels`` marks good documents with 1.  Only those count; texts without words don't."""
    good = measured.where("n_words > 0").join(labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("id")).distinct(), "id")
    value = {m: F.expr(e) for m, e in MEASURES.items()}
    above = [F.count_if(value[m] > c).alias(f"{m}_{i}") for m in MEASURES for i, c in enumerate(CUTOFFS[m])]
    counted = good.groupBy("stratum").agg(F.count("*").alias("n"), *above)
    tests = [F.struct(F.lit(m).alias("measure"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"), F.col(f"{m}_{i}").alias("rejected")) for m in MEASURES for i, c in enumerate(CUTOFFS[m])]
    strata = F.count("*").over(Window.partitionBy("measure", "step"))
    tested = counted.select("stratum", "n", F.explode(F.array(*tests)).alias("t")).select("stratum", "n", "t.*").withColumn("strata", strata)
    tail = F.udf(lambda k, n: binomial_tail(k, n, FALSE_REJECTIONS), "double")
    proven = tail("rejected", "n") <= ERROR_LEVEL / (F.col("strata") * len(MEASURES))
    so_far = Window.partitionBy("stratum", "measure").orderBy("step")
    held = tested.withColumn("proven", F.min(proven).over(so_far)).where("proven")
    return held.groupBy("stratum").agg(*(F.min(F.when(F.col("measure") == m, F.col("cutoff"))).alias(m) for m in MEASURES))


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_measures`` and ``kept`` to measured texts."""
    known = cutoffs.select(F.col("stratum").alias("s"), *(F.col(m).alias(f"{m}_most") for m in MEASURES))
    failed = F.filter(F.array(*(F.when(F.expr(e) > F.col(f"{m}_most"), F.lit(m)) for m, e in MEASURES.items())), lambda x: x.isNotNull())
    return (
        measured.join(known, F.col("stratum").eqNullSafe(F.col("s")), "left")
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
        .withColumn("failed_measures", F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
        .select("id", *_COUNTS, "base_failed", "kept", "failed_measures")
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """One row per document: its counts, whether it fails the fixed rules (under 50
    words, or over half of them in repeated three-word windows), whether it is
    kept, and which certified measures it fails.

    NULL and empty texts have no words and fail.  A NULL stratum is a stratum
    of its own.  Without labels only the fixed rules apply."""
    measured = stored(text_measures(docs, id_col, text_col, stratum_col), "measures")
    cutoffs = stored(certified_cutoffs(measured, labels, id_col, good_col), "cutoffs")
    return judged(measured, cutoffs).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, certified on the ``labels`` table."""
    return apply_quality_rules(documents(spark, tables_dir), documents(spark, tables_dir, "labels"))
