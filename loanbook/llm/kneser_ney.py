"""Perplexity of documents under a Kneser-Ney model of the words of trusted text.

The model predicts each word, and the end of a text, from the word before it (Chen and
Goodman's interpolated modified Kneser-Ney smoothing).  It holds every word and
every pair of neighbours of the trusted text, so it grows with that text, and it is a
table that no task or driver ever holds as a whole.

Its values add up: a word is worth ln(P(word) / P(unknown word)) plus the logarithm of the
share that it leaves to words not seen behind it, and a known pair is worth what
it adds to its two words.  The log-probability of a document is the sum over its words and
pairs.  The most frequent ones are looked up inside the tasks that read the documents, so that
none of them becomes a hot key.  The others meet the model in one shuffle.  They are many and short,
so they travel sorted and packed, without most of those that the model lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.tables import documents, keep_ids, scratch, shuffles_removed, small_batches, stored
from loanbook.llm.words import Texts, slices, words

TRUSTED_QUANTILE = 0.995
#: One in so many trusted documents isn't learned from; these set the thresholds.
FOLDS = 5
#: Entries of the model that every task holds, 16 bytes each.
FREQUENT = 1 << 17
#: Other entries of the model that a task holds at once, about.
PART = 1 << 20
#: Grams that a task gathers before it sorts and packs them.
WAITING = 1 << 21
#: Documents are scored in so many shares, one after the other, so that the grams of only one share are on disk.
SHARES = 4
PACKET = {"part": pa.int32(), "n": pa.int32(), "grams": pa.binary(), "others": pa.binary()}
#: Bits of a gram that are sent; two grams agree in these once in 2**52 pairs.
SENT = np.uint64(0xFFFFFFFFFFFFF000)
#: Hashes like those of words, so that they and their pairs differ from others in the bits that are sent.
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Punctuation, and characters of scripts that put no space between words, are words of their own.
#: The look ahead only saves time, as looking up the script of every Latin letter takes long.
SINGLE = r"(?=[^a-z0-9\s])(?:[^\p{L}\p{M}\p{N}\s]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def separated(text: Column) -> Column:
    """The text in lower case with white space between all words."""
    return F.regexp_replace(F.lower(text), SINGLE, " $0 ")


def _neighbours(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash of the word before and hash of the word for every word and end of a text; words per text.

    Texts without words have none."""
    found = words(texts)
    filled = np.flatnonzero(found.counts)
    lengths = found.counts[filled] + 2
    ends = np.cumsum(lengths)
    line = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    line[ends - lengths], line[ends - 1] = START, END
    line[line == 0] = found.hashes
    follows = np.ones(len(line), bool)
    follows[ends - lengths] = False
    at = np.flatnonzero(follows)
    return np.repeat(filled, lengths)[at], line[at - 1], line[at], found.counts


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before ^ (word << np.uint64(1) | word >> np.uint64(63))


def _pair_column(before: str, word: str) -> Column:
    return F.col(before).bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in slices(batch.column("text"), 4 << 20):
            _, before, word, _ = _neighbours(texts)
            _, first, n = np.unique(_pair(before, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(n)], names=["before", "word", "n"])


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes from a count ``n`` of this table."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    cuts = [0.5, 0.5, 0.5]
    if n1 and n2 and n3 and n4:
        y = n1 / (n1 + 2 * n2)
        cuts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    cuts = [min(max(cut, 0.05), k - 0.05) for k, cut in enumerate(cuts, 1)]
    return F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])


def _with_words(pairs: DataFrame, both: DataFrame, how: str) -> DataFrame:
    """``pairs`` with ``total`` and ``rest`` of the word before and ``p`` of the word."""
    return pairs.join(both.select(F.col("word").alias("before"), "total", "rest"), "before", how).join(both.select("word", "p"), "word", how)


def train(texts: DataFrame) -> tuple[DataFrame, float | None]:
    """``(gram, n, value)`` for all words and pairs of a ``text`` column, and the probability of an unknown word.

    The probability is None if there are no words."""
    pairs = texts.select(separated(F.col("text")).alias("text")).mapInArrow(_count, "before bigint, word bigint, n bigint")
    with scratch(texts.sparkSession) as keep:
        return _smoothed(keep(pairs.groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs"), keep)


def _smoothed(pairs: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, float | None]:
    """The model of all counted pairs; ``keep`` stores what only its making needs."""
    pairs = pairs.withColumn("cut", _discount(pairs))
    # A word alone is as likely as the number of different words that it follows.
    single = keep(pairs.groupBy("word").agg(F.count("*").alias("n")), "words")
    single = single.withColumn("cut", _discount(single))
    total, cut, kinds = single.agg(F.sum("n"), F.sum("cut"), F.count("*")).first()
    unknown = cut / total / (kinds + 1) if total else None
    single = single.select("word", ((F.col("n") - F.col("cut")) / F.lit(total) + F.lit(unknown)).alias("p"))
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
    both = keep(single.join(contexts.withColumnRenamed("before", "word"), "word", "full_outer"), "words")

    worth = F.coalesce(F.ln(F.col("p") / F.lit(unknown)), F.lit(0.0)) + F.coalesce(F.ln("rest"), F.lit(0.0))
    alone = both.select(F.col("word").alias("gram"), F.coalesce("total", F.lit(0)).alias("n"), worth.alias("value"))
    # Most pairs are of two frequent words, whose values every task gets; only the others are shuffled.
    frequent = keep(both.orderBy(F.desc("total"), "word").limit(FREQUENT), "frequent")
    near = _with_words(pairs, F.broadcast(frequent), "left")
    both_frequent = F.col("total").isNotNull() & F.col("p").isNotNull()
    far = _with_words(near.where(~both_frequent).select(*pairs.columns), both, "inner")
    joined = near.where(both_frequent).unionByName(far)
    lower = F.col("rest") * F.col("p")
    gain = F.ln(((F.col("n") - F.col("cut")) / F.col("total") + lower) / lower)
    return stored(alone.union(joined.select(_pair_column("before", "word"), "n", gain)), "model"), unknown


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of an array; those of equal weight stand together."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    flat = np.frombuffer(pa.decompress(packed, n * size, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(dtype).reshape(n)


def _packets(gram: np.ndarray, other: np.ndarray, bits: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Part, length, grams and what belongs to them, for each of the ``2**bits`` parts of all grams that occurs."""
    gram = gram & SENT
    order = np.argsort(gram)
    gram, other = gram[order], other[order]
    part = gram >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.diff(part)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(gram)]):
        if last > first:
            yield int(part[first]), int(last - first), _pack(np.diff(gram[first:last], prepend=np.uint64(0))), _pack(other[first:last])


def _known_bits(model: DataFrame, entries: int) -> np.ndarray:
    """Eight bits or more for each entry of the model, up to 64 MB, of which its gram sets two in one place."""
    size = min(max(entries // 8, 1).bit_length(), 23)
    slot = F.shiftrightunsigned("gram", 64 - size).alias("slot")
    found = model.groupBy(slot).agg(F.expr("bit_or(shiftleft(1L, CAST(gram & 63 AS INT)) | shiftleft(1L, CAST(shiftright(gram, 6) & 63 AS INT)))").alias("bits")).toArrow()
    known = np.zeros(1 << size, np.uint64)
    known[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return known


def _maybe_known(known: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Whether the model may have a gram; False is certain."""
    bits = known[gram >> np.uint64(65 - len(known).bit_length())]
    return (bits >> (gram & np.uint64(63)) & bits >> (gram >> np.uint64(6) & np.uint64(63)) & np.uint64(1)).astype(bool)


def _valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents' own rows as they are, and for each packet of their grams a row per document with the sum of its values.

    The packets of a part of the model come before those of the documents."""
    names = ["row", "id", "stratum", "words", "log"]
    held, model, grams, values = None, [], np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        packets = batch.column("n").is_valid()
        own = batch.filter(pc.invert(packets))
        yield pa.RecordBatch.from_arrays([own.column(name) for name in names], names=names)
        kinds = [own.column(name).type for name in names]
        for packet in batch.filter(packets).select(["part", "row", "n", "grams", "others"]).to_pylist():
            gram = np.cumsum(_unpack(packet["grams"], packet["n"], np.uint64))
            if packet["part"] != held:
                held, model, grams, values = packet["part"], [], np.empty(0, np.uint64), np.empty(0)
            if packet["row"] is None:
                model.append((gram, _unpack(packet["others"], packet["n"], np.float64)))
                continue
            if model:
                grams, values = (np.concatenate(column) for column in zip(*model))
                order = np.argsort(grams)
                grams, values, model = grams[order], values[order], []
            if not len(grams):
                continue
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            known = grams[at] == gram
            text, place = np.unique(_unpack(packet["others"], packet["n"], np.uint32)[known], return_inverse=True)
            sums = np.bincount(place, values[at[known]], len(text)).astype(np.float64)
            nothing = [pa.nulls(len(text), kind) for kind in kinds[1:4]]
            yield pa.RecordBatch.from_arrays([pa.array(packet["row"] + text.astype(np.int64)), *nothing, pa.array(sums)], names=names)


def _model_packets(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``gram`` and ``value`` columns of a part of the model in packets."""
    waiting, n = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append((batch.column("gram").to_numpy().view(np.uint64), batch.column("value").to_numpy()))
            n += len(batch)
        if n and (batch is None or n >= WAITING):
            packets = _packets(*(np.concatenate(column) for column in zip(*waiting)), bits)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*packets), PACKET.values())], names=list(PACKET))
            waiting, n = [], 0


def score(docs: DataFrame, model: DataFrame, unknown: float | None) -> DataFrame:
    """``(id, stratum, words, perplexity)`` for every row of ``(id, stratum, text)``; perplexity is per word.

    It is NULL for texts without words, and for all if the model knows none."""
    top = model.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    others = model.limit(0)
    if len(top) == FREQUENT:
        least, last = top["n"][-1].as_py(), top["gram"][-1].as_py()
        others = model.where((F.col("n") < least) | (F.col("n") == least) & (F.col("gram") > last))
    top = top.sort_by("gram")
    frequent = [np.append(top.column(c).to_numpy(), last) for c, last in (("gram", np.iinfo(np.int64).max), ("value", 0.0))]
    entries = others.count()
    bits = max(6, (entries // PART).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast((*frequent, _known_bits(others, entries)))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sum of its frequent entries, and packets of the other entries of many."""
        grams, values, maybe = shared.value
        waiting, n = [], 0
        for batch in chain(batches, [None]):
            for first, last, texts in slices(batch.column("text"), 1 << 20) if batch is not None else ():
                text, before, word, counts = _neighbours(texts)
                # The start of a text is no word, but leaves a share like one.
                opens = before == START
                text = np.concatenate([text, text, text[opens]])
                gram = np.concatenate([word, _pair(before, word), before[opens]])
                at = np.searchsorted(grams[:-1], gram.view(np.int64))
                known = grams[at] == gram.view(np.int64)
                sums = np.bincount(text[known], values[at[known]], len(texts)).astype(np.float64)  # integers if nothing is known
                rows = batch.slice(first, last - first)
                own = rows.column("row").to_numpy()
                kinds = [rows.column("id").type, rows.column("stratum").type]
                part = pa.array((own % (1 << bits)).astype(np.int32))
                nothing = [pa.nulls(len(own), kind) for kind in list(PACKET.values())[1:]]
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("id"), rows.column("stratum"), pa.array(counts), pa.array(sums), part, *nothing], names=names)
                asked = np.flatnonzero(~known)
                asked = asked[_maybe_known(maybe, gram[asked])]
                waiting.append((gram[asked], own[text[asked]]))
                n += len(asked)
            if n and (batch is None or n >= WAITING):
                gram, row = (np.concatenate(column) for column in zip(*waiting))
                start = int(row.min())
                packets = list(_packets(gram, (row - start).astype(np.uint32), bits))
                nothing = [pa.nulls(len(packets), kind) for kind in (*kinds, pa.int64(), pa.float64())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*packets), PACKET.values())]
                yield pa.RecordBatch.from_arrays([pa.array([start] * len(packets), pa.int64()), *nothing, *columns], names=names)
                waiting, n = [], 0

    names = ["row", "id", "stratum", "words", "log", *PACKET]
    summed = f"row bigint, id {dict(docs.dtypes)['id']}, stratum string, words bigint, log double"
    packet = "part int, n int, grams binary, others binary"
    model_packets = others.select("gram", "value").mapInArrow(partial(_model_packets, bits), packet)
    events = F.col("words") + 1  # the end of the text is predicted too
    perplexity = F.when(F.col("words") > 0, F.exp(-F.col("log") / events) / F.lit(unknown))
    scores = []
    for share in range(SHARES):
        source = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(SHARES)) == share)
        source = source.select(F.monotonically_increasing_id().alias("row"), "id", "stratum", separated(F.col("text")).alias("text"))
        together = source.mapInArrow(looked_up, f"{summed}, {packet}").unionByName(model_packets, allowMissingColumns=True)
        # Without a row number, the model's packets come first.
        valued = together.repartition("part").sortWithinPartitions("part", "row").mapInArrow(_valued, summed)
        sums = valued.groupBy("row").agg(F.max("id").alias("id"), F.max("stratum").alias("stratum"), F.max("words").alias("words"), F.sum("log").alias("log"))
        scores.append(stored(sums.select("id", "stratum", "words", perplexity.alias("perplexity")), "perplexity"))
    shared.destroy()
    return reduce(DataFrame.unionByName, scores)


def judge_by_perplexity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """``(id_col, perplexity, most, kept)`` for every row of ``docs``.

    Documents that ``labels`` marks with 1 are the trusted text.  The model learns from four
    fifths of them.  ``most`` is a high quantile of the others' perplexities in the document's
    stratum, or of all of theirs where the stratum (or a NULL one) has none.  Texts without words
    and NULL texts have no perplexity and aren't kept.  Where nothing sets a
    threshold, all other documents are kept."""
    source = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), F.col(text_col).alias("text"))
    good = labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("id")).distinct()
    good = stored(good.withColumn("learned", F.crc32(F.col("id").cast("string")) % FOLDS != 0), "trusted")
    learned = stored(good.where("learned").select("id"), "learned")
    with small_batches(docs.sparkSession), shuffles_removed(docs.sparkSession):
        scores = score(source, *train(keep_ids(source, learned, "id")))
    quantile = F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10_000)
    others = stored(scores.join(good.where("NOT learned"), "id", "left_semi"), "others")
    strata = stored(others.where("stratum IS NOT NULL").groupBy("stratum").agg(quantile.alias("own")), "quantiles")
    overall = others.agg(quantile).first()[0]
    most = F.coalesce("own", F.lit(overall).cast("double"))
    kept = (F.col("words") > 0) & F.coalesce(F.col("perplexity") <= most, F.lit(True))
    return scores.join(strata, "stratum", "left").select(F.col("id").alias(id_col), "perplexity", most.alias("most"), kept.alias("kept"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity verdict of every document; the model learns from those labelled good."""
    return judge_by_perplexity(documents(spark, tables_dir), documents(spark, tables_dir, "labels"))
