"""Near-duplicate documents by ProbMinHash over word shingles.

A distinct five-word shingle weighs 1 to 1.25, more if its words are long, as short ones are often
phrases of many texts.  It has this weight in every text and however often it occurs, so that candidates are
found by nearly the same similarity of sets that decides in the end.
ProbMinHash (Ertl, 2020) lets each shingle arrive at random times at a rate of
its weight and at a random slot each time; a slot keeps its earliest arrival.
Two texts agree in a slot with their probability Jaccard similarity.  Once all
slots are filled, later arrivals can't matter, so a text needs few arrivals
however long it is.  Equal bands of slots give candidate pairs, and the exact
Jaccard similarity of the two shingle sets decides.

In a bucket of equal bands, one member is first compared with all others.  Only
members that this leaves in different classes are then compared with each other: in
small buckets as pairs, in large ones block by block inside a task, which
returns similar pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.components import components
from loanbook.llm.tables import documents, join_counted, keep_ids, stored
from loanbook.llm.words import distinct_shingles, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SMALL_BUCKET = 16
#: The most that one side of a compared block holds on average, whichever is reached first.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21
ARRIVALS = 16_384  # about as many are drawn at once
#: A pair at the similarity 0.8 shares no band once in 17,000 times, and once in 1,000 if all shingles that differ weigh
#: most and all common ones least (a probability Jaccard similarity of 0.8 / (0.8 + 0.2 * 1.25) = 0.76).
BANDS, BAND_SLOTS = 32, 6


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The shingle of the earliest arrival in every slot, for each of ``n_texts`` texts.

    ``text`` is ascending.  Texts without shingles get zeros."""
    arrival = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, np.uint64)
    total = np.bincount(text, weight, n_texts)
    until = np.divide(slots * (np.log(slots) + 3), total, out=np.zeros(n_texts), where=total > 0)
    while len(text):
        own, element, rate = text, shingle, weight
        time, step = np.zeros(len(own)), 0
        while len(own):
            steps = np.arange(step + 1, step + 1 + min(64, 1 + ARRIVALS // len(own)), dtype=np.uint64)
            step += len(steps)
            draw = mix(element[:, None] + steps * np.uint64(0xD1B54A32D192ED03))
            times = -np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52) / rate[:, None]
            times[:, 0] += time
            times = np.cumsum(times, axis=1)
            row, at = np.nonzero(times <= until[own][:, None])
            early = times[row, at]
            slot = own[row] * slots + (mix(draw[row, at]) % np.uint64(slots)).astype(np.int64)
            np.minimum.at(arrival, slot, early)
            won = arrival[slot] == early
            winner[slot[won]] = element[row[won]]
            more = times[:, -1] <= until[own]
            own, element, rate, time = own[more], element[more], rate[more], times[more, -1]
        open_texts = np.isinf(arrival.reshape(n_texts, slots)).any(1)
        again = open_texts[text]
        text, shingle, weight = text[again], shingle[again], weight[again]
        until = until * 2
    return winner.reshape(n_texts, slots)


def weights(shingle: np.ndarray) -> np.ndarray:
    """1 to 1.25 by the length of a shingle's words, which the lowest bits of its hash tell."""
    return 1 + (shingle & np.uint64(15)).astype(np.float64) / 60


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 2**63, (BANDS, BAND_SLOTS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for first, last, texts in slices(batch.column("text")):
            text, shingle, _ = distinct_shingles(texts, SHINGLE_WORDS)
            slots = signatures(text, shingle, weights(shingle), len(texts), BANDS * BAND_SLOTS)
            bands = mix((mix(slots).reshape(-1, BANDS, BAND_SLOTS) * factors).sum(2, dtype=np.uint64))
            filled = np.isin(np.arange(len(texts)), text)
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32), pa.array(bands[filled].ravel().view(np.int64))
            )
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("digest"), lists], names=["id", "digest", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in slices(batch.column("text")):
            text, shingle, _ = distinct_shingles(texts, SHINGLE_WORDS)
            cuts = (np.searchsorted(text, np.arange(len(texts) + 1)) * 4).astype(np.int32)
            values = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer((shingle >> np.uint64(16)).astype(np.uint32))])
            sizes = pa.array(np.diff(cuts) // 4)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), sizes, values], names=["id", "size", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([x, y]))
            common = np.count_nonzero(both[1:] == both[:-1])
            keep.append(common >= SIMILARITY * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, class_id, class_size)`` for every row of ``docs``.

    A class joins equal texts and texts linked, directly or through others, by
    a Jaccard similarity of 0.8 or more of their sets of five-word shingles.
    Its id is the smallest document id in it.  A text of one to four words is
    one shingle; texts without words are alike only if equal; a NULL text
    stays alone.  Rows with one id share a class.  A row without an id stays alone in
    a class without an id.  Other columns are ignored."""
    signed, named = _members(docs, id_col, text_col)
    sizes = stored(named.groupBy("class_id").agg(F.sum("n").alias("class_size"), F.count("*").alias("texts")), "sizes")
    sized = stored(join_counted(named, sizes, "class_id", "texts").select("digest", "class_id", "class_size", "n"), "names")
    classes = join_counted(signed, sized, "digest", "n").select(F.col("id").alias(id_col), "class_id", "class_size")
    nameless = docs.where(F.col(id_col).isNull()).select(id_col, F.col(id_col).alias("class_id"), F.lit(1).cast("bigint").alias("class_size"))
    return classes.union(nameless)


def _digest(id_col: str, text_col: str) -> Column:
    return F.when(F.col(text_col).isNull(), F.concat(F.lit("null "), F.col(id_col).cast("string"))).otherwise(F.md5(text_col))


def _members(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(id, digest)`` for every row with an id, and ``(digest, n, class_id)`` for every text, which ``n`` rows have."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    id_type = dict(source.dtypes)["id"]
    signed = stored(source.select("id", "text", _digest("id", "text").alias("digest")).mapInArrow(_band_rows, f"id {id_type}, digest string, buckets array<bigint>"), "signatures")
    copies = stored(signed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")), "copies")
    banded = signed.join(copies.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("buckets").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", "bucket").alias("o"), "id"))["id"].alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(hubs, "bucket"), "buckets")

    links = _verified(source, shared.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    classes = stored(components(links), "classes")
    placed = shared.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("l"), F.max("component").alias("m")).where("l <> m").select("bucket")
    rest = stored(placed.where("id <> hub").join(open_buckets, "bucket", "left_semi").select("bucket", "id", "component", "n"), "open")
    small, other = rest.where(F.col("n") <= SMALL_BUCKET), rest.select("bucket", F.col("id").alias("id2"), F.col("component").alias("component2"))
    pairs = small.join(other, "bucket").where("id < id2 and component <> component2").select(F.col("id").alias("a"), F.col("id2").alias("b")).distinct()
    more = _verified(source, pairs).union(_similar_in_blocks(source, rest.where(F.col("n") > SMALL_BUCKET)))
    classes = stored(components(links.union(more)), "classes")

    named = stored(copies.join(classes, copies["first"] == classes["id"], "left").select("digest", "n", F.coalesce("component", "first").alias("class_id")), "names")
    return signed.select("id", "digest"), named


def _shingles_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, size, shingles)`` of the texts whose id is in ``ids``; ``size`` is the number of shingles."""
    wanted = stored(ids.distinct(), "ids")
    sets = keep_ids(source, wanted, "id").mapInArrow(_shingle_sets, f"id {dict(source.dtypes)['id']}, size int, shingles binary")
    return stored(sets, "shingles").dropDuplicates(["id"])


def _verified(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    id_type = dict(source.dtypes)["id"]
    sets = _shingles_of(source, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    sets = sets.drop("size")
    with_both = pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a")
    return stored(with_both.select("a", "b", "x", "y").mapInArrow(_similar, f"a {id_type}, b {id_type}"), "similar")


def _incidence(sets: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(vocabulary)), np.float32)
    for row, shingles in zip(out, sets):
        at = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
        row[at[vocabulary[at] == shingles]] = 1
    return out


def _similar_in_block(table: pa.Table) -> pa.Table:
    """Similar pairs of different components between the two sides of one block."""
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("shingles")]
    sizes, side = np.array([len(x) for x in sets]), table.column("side").to_numpy()
    component = table.column("component").to_pandas().factorize()[0]
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    found = []
    if len(left) and len(right):
        common = np.zeros((len(left), len(right)), np.float32)
        vocabulary = np.unique(np.concatenate([sets[i] for i in left]))
        for at in range(0, len(vocabulary), 8192):  # bounds the size of the matrices
            part = vocabulary[at : at + 8192]
            common += _incidence([sets[i] for i in left], part) @ _incidence([sets[i] for i in right], part).T
        alike = common >= SIMILARITY * (sizes[left][:, None] + sizes[right] - common)
        alike &= component[left][:, None] != component[right]
        # One link to each other component is enough to join the two.
        for i, row in zip(left, alike):
            hits = right[row]
            found += [(i, j) for j in hits[np.unique(component[hits], return_index=True)[1]]]
    ids = table.column("id")
    a, b = (ids.take(pa.array([f[k] for f in found], pa.int64())) for k in (0, 1))
    return pa.table({"a": a, "b": b})


def _similar_in_blocks(source: DataFrame, members: DataFrame) -> DataFrame:
    """Similar pairs of different components inside each bucket of ``(bucket, id, component)``.

    A bucket's members are dealt into parts of about ``BLOCK`` texts, fewer if these are long; every two parts meet in one task."""
    id_type = dict(source.dtypes)["id"]
    sets = _shingles_of(source, members.select("id"))
    parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES), F.lit(1)).cast("int")
    buckets = stored(members.join(sets.select("id", "size"), "id").groupBy("bucket").agg(parts.alias("parts")), "blocks")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    dealt = members.join(buckets, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = [F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    sides = F.when(F.col("own") == F.col("other"), F.array(F.lit(0), F.lit(1))).otherwise(F.array((F.col("own") > F.col("other")).cast("int")))
    rows = dealt.select("bucket", *block, "id", "component", F.explode(sides).alias("side"))
    return stored(rows.join(sets.drop("size"), "id").groupBy("bucket", "i", "j").applyInArrow(_similar_in_block, f"a {id_type}, b {id_type}"), "similar")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, tables_dir))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class: the one whose id names the class.

    Of several rows with that id, the one with the smallest digests of text and row is kept.
    Rows without an id stay."""
    own = F.min(F.when(F.col("id") == F.col("class_id"), F.col("digest")))
    signed, named = _members(docs, id_col, text_col)
    kept = stored(join_counted(signed, named, "digest", "n").groupBy(F.col("id").alias(id_col)).agg(own.alias("_digest"), F.count("*").alias("_rows")).where("_digest IS NOT NULL"), "kept")
    single = docs.join(kept.where("_rows = 1"), id_col, "left_semi")
    # Only rows with a repeated id are shuffled.
    repeated = docs.join(kept.where("_rows > 1"), id_col).where(_digest(id_col, text_col) == F.col("_digest"))
    order = Window.partitionBy(id_col).orderBy(F.md5(F.to_json(F.struct(*docs.columns))))
    one = repeated.withColumn("_row", F.row_number().over(order)).where("_row = 1").select(*docs.columns)
    return single.select(*docs.columns).union(one).union(docs.where(F.col(id_col).isNull()))
