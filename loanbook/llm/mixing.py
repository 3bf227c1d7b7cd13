"""Mix sources to target weights with hash-threshold histograms.

Each source gets a word budget.  Whole copies of a source are taken while the budget
allows; for the rest, a document is taken once more if the hash of its id lies
below the source's threshold.  The threshold comes from a histogram of words by
hash bucket: only the bucket in which the budget runs out is divided further,
until it holds one document.  Nothing is sorted, thresholds for larger budgets
contain those for smaller ones, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.tables import documents, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MOST_COPIES = 1.5, 2
WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, STEP_BITS = 60, 10


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn and divide
    ``share`` times all words.  No target exceeds ``most_copies`` times its
    source; what that frees goes to the others by weight.  That final state is
    one level L with target = min(limit, L * weight), found from running sums
    over the sources by limit / weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most_copies))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    capped = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * share - capped) / free
    levels = weighed.withColumn("level", F.when(level <= F.col("ratio"), level))
    target = F.least("limit", F.coalesce(F.max("level").over(whole) * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, copies, below)``: whole copies, and the hash below which documents are taken once more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("source", "source_size", "target", copies.cast("int").alias("copies"))
    # low: everything below this hash is taken, with `missing` words still to find in the bucket that starts there.
    state = stored(state.select("source", "copies", F.lit(0).cast("bigint").alias("low"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("missing")), "thresholds")
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = sized.join(state.select(F.col("source").alias("s"), "low"), F.col("source").eqNullSafe(F.col("s")))
        if bits + STEP_BITS < HASH_BITS:
            inside = inside.where(F.shiftright("hash", bits + STEP_BITS) == F.shiftright("low", bits + STEP_BITS))
        buckets = inside.groupBy("source", F.shiftright("hash", bits).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        reached = buckets.withColumn("before", before).join(state.select(F.col("source").alias("s"), "missing"), F.col("source").eqNullSafe(F.col("s")))
        last = reached.where("before <= missing").groupBy("source").agg(F.max_by(F.struct("bucket", "before", "words", "n"), "bucket").alias("b"))
        found = last.select(F.col("source").alias("s"), "b.*")
        state = stored(
            state.select("source", "copies", "low", "missing").join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "copies",
                F.coalesce(F.shiftleft("bucket", bits), "low").alias("low"),
                (F.col("missing") - F.coalesce("before", F.lit(0))).alias("missing"),
                F.coalesce("words", F.lit(0)).alias("words"),
                F.lit(1 << bits).cast("bigint").alias("width"),
                F.coalesce("n", F.lit(0)).alias("n"),
            ),
            "thresholds",
        )
        if not state.where("n > 1").head(1):
            break
    # The last bucket goes in if that comes nearer to the budget.
    taken = F.col("missing") > F.col("words") / 2
    return stored(state.select("source", "copies", (F.col("low") + F.when(taken, F.col("width")).otherwise(0)).alias("below")), "thresholds")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id_col, size, source_size, target, copies, taken)`` for every document.

    ``size`` is the number of words (NULL: 0), ``copies`` how often the mix takes
    the document, ``taken`` its words in the mix.  Rows with one id are taken together."""
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - HASH_BITS).alias("hash"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    rules = stored(targets.join(_thresholds(sized, targets).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("source"), "rules")
    copies = F.col("copies") + (F.col("hash") < F.col("below")).cast("int")
    mixed = sized.join(rules, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", F.least(copies, F.lit(MOST_COPIES)))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed rows of ``docs``: left out, once, or repeated.

    Rows with one id are taken together, as are those without an id."""
    copies = stored(mix_sources(docs, id_col, text_col, source_col).where("copies > 0").groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies")), "copies")
    return docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_sources(documents(spark, tables_dir))
