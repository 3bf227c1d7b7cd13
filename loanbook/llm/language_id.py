"""Language identification by averaged subword embeddings and a linear softmax.

Each run of three and of five bytes of the lower-case text is hashed to a row of an
embedding table; a text is the mean of its rows, and a linear softmax gives the
language.  The model is fitted by stochastic gradient descent on a bounded
sample of labelled texts.  As all steps up to the softmax are linear, the
tables are multiplied once after training, and prediction only adds up rows.
A temperature fitted on texts that training didn't see makes the scores honest
probabilities; a text whose best language is more likely wrong than right is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.tables import documents, keep_ids, stored
from loanbook.llm.words import Texts, slices

UNKNOWN = "und"
SIZES, ROWS_LOG2, DIMENSIONS = (3, 5), 16, 16
SAMPLE_PER_LANGUAGE = 600
#: Different subword runs that a sampled text is learned from, so that its length doesn't matter (24 KB a text).
SAMPLE_RUNS = 4096
EPOCHS, BATCH, RATE = 6, 32, 20.0
LEAST_CONFIDENCE = 0.5
FOLDS = 5

#: Digits, ASCII punctuation and white space all read as one separator.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [b if chr(b).isalpha() else 0x20 for b in range(128)]


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run size: the table row of the run that ends at each byte, and the text offsets of these runs.

    Runs are cut short at the start of a text by leaving out the first bytes."""
    data = _LETTERS[texts.data]
    for size in SIZES:
        code = np.full(len(data), size, np.uint32)
        for back in range(min(size, len(data))):
            code[back:] = code[back:] * np.uint32(0x01000193) ^ data[: len(data) - back]
        code *= np.uint32(0x9E3779B1)
        whole = np.ones(len(data), bool)
        for back in range(size - 1):
            at = texts.offsets[:-1] + back
            whole[at[at < len(whole)]] = False
        yield (code >> np.uint32(32 - ROWS_LOG2))[whole], np.concatenate([[0], np.cumsum(whole)])[texts.offsets]


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray  # per row and language: what it adds to the language's mean
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, offsets in _features(texts):
            n += np.diff(offsets)
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                total[filled] += np.add.reduceat(self.table[rows], offsets[:-1][filled], axis=0, dtype=np.float64)
        logits = (total / np.maximum(n, 1)[:, None] + self.bias) / self.temperature
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Table rows of each text and their shares, as binaries; of a long text the ``SAMPLE_RUNS`` most frequent."""
    for batch in batches:
        out = []
        for _, _, texts in slices(batch.column("text")):
            found = list(_features(texts))
            for i in range(len(texts)):
                rows, counts = np.unique(np.concatenate([r[o[i] : o[i + 1]] for r, o in found]), return_counts=True)
                if len(rows) > SAMPLE_RUNS:
                    most = np.sort(np.argsort(-counts, kind="stable")[:SAMPLE_RUNS])
                    rows, counts = rows[most], counts[most]
                out.append((rows.astype(np.uint16).tobytes(), (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.binary())], names=["id", "lang", "rows", "shares"])


def fit(sample: list[tuple[str, bytes, bytes]]) -> Model:
    """Fit on (language, table rows, shares); every fifth text only serves to set the temperature."""
    languages = sorted({lang for lang, _, _ in sample})
    label = np.array([languages.index(lang) for lang, _, _ in sample])
    bags = [(np.frombuffer(r, np.uint16).astype(np.int64), np.frombuffer(s, np.float32)) for _, r, s in sample]
    rng = np.random.default_rng(3)
    held = np.arange(len(sample)) % 5 == 0
    trained = np.flatnonzero(~held) if (~held).any() else np.arange(len(sample))
    embedding = rng.normal(0, 0.1, (1 << ROWS_LOG2, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def joined(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.concatenate([bags[i][0] for i in which]), np.concatenate([bags[i][1] for i in which]), np.repeat(np.arange(len(which)), [len(bags[i][0]) for i in which])

    def means(rows: np.ndarray, shares: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, DIMENSIONS), np.float32)
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        if len(cuts):
            out[text[cuts]] = np.add.reduceat(embedding[rows] * shares[:, None], cuts, axis=0)
        return out

    for epoch in range(EPOCHS):
        for which in np.array_split(rng.permutation(trained), max(1, len(trained) // BATCH)):
            rows, shares, text = joined(which)
            mean = means(rows, shares, text, len(which))
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(which)), label[which]] -= 1
            error *= RATE * (1 - epoch / EPOCHS) / len(which)
            back = error @ weights.T
            weights -= 0.1 * mean.T @ error
            bias -= 0.01 * error.sum(0)
            np.subtract.at(embedding, rows, back[text] * shares[:, None] * 10)
    unseen = np.flatnonzero(held)
    logits = means(*joined(unseen), len(unseen)) @ weights + bias
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(unseen)), label[unseen]], 1e-12)).mean()
    temperature = min(np.geomspace(0.3, 10, 40), key=loss)
    return Model(languages, (embedding @ weights).astype(np.float32), bias, float(temperature))


def train(labelled: DataFrame) -> Model | None:
    """Fit on ``(id, lang, text)``: of each language the ``SAMPLE_PER_LANGUAGE`` texts with the smallest id hashes.

    NULLs and texts without letters don't count; None if nothing is left.  Every
    language is learned, so the sample and the model grow with their number."""
    usable = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("id", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = stored(usable.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("id").distinct(), "sample")
    bags = keep_ids(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), chosen, "id")
    bags = bags.mapInArrow(_bags, f"id {dict(labelled.dtypes)['id']}, lang string, rows binary, shares binary")
    sample = sorted(map(tuple, bags.collect()), key=lambda r: (str(r[0]), r[1], r[2]))
    return fit([(r[1], bytes(r[2]), bytes(r[3])) for r in sample]) if sample else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(id, lang_pred, score, rejected)`` for ``(id, text)``.

    NULL texts, texts without a letter and all texts without a model are
    ``und`` with the score 0, and rejected."""

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, last, texts in slices(batch.column("text")):
                rows = batch.slice(first, last - first)
                readable = rows.column("readable").to_numpy(zero_copy_only=False)
                p = model.probabilities(texts)
                score = np.where(readable, p.max(1), 0.0)
                best = names[np.where(readable, p.argmax(1), len(model.languages))]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(best, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    if model is None:
        out = docs.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        out = docs.select("id", F.lower("text").alias("text"), readable.alias("readable")).mapInArrow(predicted, f"id {dict(docs.dtypes)['id']}, lang_pred string, score double")
    return out.withColumn("rejected", F.col("score") < LEAST_CONFIDENCE)


def _source(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[DataFrame, DataFrame]:
    """All documents as ``(id, lang, text)``, and the folds to learn from."""
    source = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    return source, source.where(~_held_out("id")).withColumn("text", F.lower("text"))


def _held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(id_col, held_out, lang_pred, score, rejected)`` for every document.

    One fold of five, chosen by the id's CRC-32, is held out from training."""
    source, labelled = _source(docs, id_col, text_col, lang_col)
    out = identify(source.select("id", "text"), train(labelled))
    return out.select(F.col("id").alias(id_col), _held_out("id").alias("held_out"), "lang_pred", "score", "rejected")


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that language identification accepts."""
    source, labelled = _source(docs, id_col, text_col, lang_col)
    rejected = stored(identify(source.select("id", "text"), train(labelled)).where("rejected").select(F.col("id").alias(id_col)).distinct(), "rejected")
    return docs.join(rejected, id_col, "left_anti")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(documents(spark, tables_dir))
