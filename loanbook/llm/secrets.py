"""Find credentials in texts: fixed patterns, and random strings by two Markov models.

The patterns find assignments to names like ``password``, cloud access keys and
long hexadecimal strings.  Random strings without a known form are found by comparing two
character models, one of random strings and one of ordinary identifiers: the
log-likelihood ratio of a string sums ln(P_random(b | a) / P_ordinary(b | a)) over its
neighbouring characters a, b.  Everything runs as Spark SQL expressions.

Positions count code points.  Spark returns the matches of a pattern and the parts between
them but no positions; both lists together give each match's start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.llm.tables import documents, keep_ids, stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Whole runs of a minimum length; the lookbehind keeps the search from trying every place inside shorter runs.
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "(?<![0-9a-f])[0-9a-f]{24,}+"}
#: A text without any of these characters can't match, which is much faster to see.
NEEDED = {"assign": (":", "="), "access": ("AKIA",)}
LEAST_ASSIGNED = 6
KINDS = (*PATTERNS, "random")
STRING = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
#: A string counts as random from this log-likelihood ratio on (e**12, about 160,000 to 1).
LEAST_RATIO = 12.0
SMOOTHING, PRIOR = 0.5, 5.0
SAMPLE_DOCUMENTS, DIGESTS = 2_000, 10


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, the combination of all up to it.

    Each step combines elements twice as far apart as the one before, so long arrays aren't copied once per element."""
    distances = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    step = lambda sums, d: F.transform(sums, lambda x, i: F.when(i >= d, combine(x, F.get(sums, i - d))).otherwise(x))
    return F.aggregate(distances, values, step)


def spans(text: Column, kind: str, pattern: str) -> Column:
    """``array<struct<start, rank, end, found>>`` of a pattern's matches, leftmost first and without overlaps."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    length = lambda part: F.length(part).cast("bigint")
    gaps = F.slice(F.transform(F.split(text, pattern, -1), length), F.lit(1), F.size(matches))
    before = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(F.slice(matches, F.lit(1), F.size(matches) - 1), length))
    starts = running(F.zip_with(gaps, before, lambda gap, match: gap + match), lambda x, y: x + y)
    span = lambda start, found: F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(found)).alias("end"), found.alias("found"))
    possible = reduce(or_, (F.contains(text, F.lit(c)) for c in NEEDED[kind])) if kind in NEEDED else F.lit(True)
    nothing = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,found:string>>")
    return F.when(possible & text.rlike(pattern), F.zip_with(starts, matches, span)).otherwise(nothing)


def apart_from(candidates: Column, known: Column) -> Column:
    """The spans of ``candidates``, which don't overlap each other, that overlap none of ``known``.

    In order of candidates' ends and known spans' starts, a candidate overlaps one
    before it exactly if the greatest end so far is beyond its start."""
    nothing = F.lit(None).cast("struct<start:bigint,rank:int,end:bigint,found:string>")
    # At equal places a candidate comes first, as spans that only touch don't overlap.
    event = lambda at, order, reach, span: F.struct(at.alias("at"), F.lit(order).alias("order"), reach.alias("reach"), span.alias("span"))
    events = F.array_sort(F.concat(
        F.transform(candidates, lambda s: event(s["end"], 0, F.lit(0).cast("bigint"), s)), F.transform(known, lambda s: event(s["start"], 1, s["end"], nothing)),
    ))
    reached = running(F.transform(events, lambda e: e["reach"]), lambda x, y: F.greatest(x, y))
    free = F.zip_with(events, reached, lambda e, reach: F.when(e["span"]["start"] >= reach, e["span"]))
    return F.when(F.size(known) == 0, candidates).otherwise(F.filter(free, lambda s: s.isNotNull()))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(string, random)`` training samples from ``SAMPLE_DOCUMENTS`` documents with the smallest id hashes.

    Ordinary strings are the texts' own words of eight or more characters, but no long hexadecimal
    or access keys.  Random ones are ``DIGESTS`` SHA-256 digests per id in three usual encodings."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = stored(source.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS), "sample")
    sample = keep_ids(source, chosen, "id")
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_-]{8,}"), F.lit(0))).alias("string"))
    ordinary = words.where(~F.col("string").rlike("[0-9a-f]{20}|AKIA[A-Z0-9]{12}"))
    sample = sample.select("id", F.explode(F.sequence(F.lit(1), F.lit(DIGESTS))).alias("k"))
    digest = F.sha2(F.concat_ws(" ", F.col("k").cast("string"), F.col("id").cast("string")), 256)
    plain = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = sample.select(F.explode(F.array(digest, plain, F.upper(plain))).alias("string"))
    return ordinary.select("string", F.lit(False).alias("random")).union(random.select("string", F.lit(True).alias("random")))


def _pairs(string: Column) -> Column:
    """Number a * 128 + b of each two neighbouring ASCII characters."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    others = F.greatest(F.length(string) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), others), F.slice(codes, F.lit(2), others), lambda a, b: a * 128 + b)


def ratio_table(samples: DataFrame) -> DataFrame:
    """One row ``(ratios)``: the log-likelihood ratio of each pair of characters, by its number.

    Without samples of both kinds all ratios tend to 0, and nothing counts as random."""
    pairs = samples.select("random", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("pair")
    counts = pairs.agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    whole = samples.sparkSession.range(128 * 128).select(F.col("id").alias("pair")).join(counts, "pair", "left").na.fill(0)
    whole = whole.withColumn("a", F.floor(F.col("pair") / 128)).withColumn("b", F.col("pair") % 128)
    before, after, everything = Window.partitionBy("a"), Window.partitionBy("b"), Window.partitionBy()  # 128 * 128 rows

    def share(n: str) -> Column:
        """P(b | a), drawn towards the frequency of b where a is rare."""
        frequency = (F.sum(n).over(after) + SMOOTHING) / (F.sum(n).over(everything) + 64 * SMOOTHING)
        return (F.col(n) + PRIOR * frequency) / (F.sum(n).over(before) + PRIOR)

    rated = whole.select("pair", F.ln(share("r") / share("o")).alias("ratio"))
    ordered = F.array_sort(F.collect_list(F.struct("pair", "ratio")))
    return rated.agg(F.transform(ordered, lambda x: x["ratio"]).alias("ratios"))


def find_secrets(docs: DataFrame, samples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, secrets)``: per document its spans ``(start, kind, end, found)`` by start, then kind.

    Random strings that overlap a pattern's match are left out.  NULL texts have no spans."""
    ratios = stored(ratio_table(samples), "ratios").scalar()
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col), *(spans(text, k, p).alias(k) for k, p in PATTERNS.items()), spans(text, "random", STRING).alias("random"), ratios.alias("ratios"))
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 1)) >= LEAST_ASSIGNED)
    known = found.select(id_col, "random", "ratios", F.concat(assigned, "access", "hex").alias("known"))

    ratio = lambda s: F.aggregate(_pairs(s["found"]), F.lit(0.0), lambda total, pair: total + F.get("ratios", pair))
    random = F.filter(apart_from(F.col("random"), F.col("known")), lambda s: ratio(s) >= LEAST_RATIO)
    spotted = F.array_sort(F.concat("known", random))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spotted, lambda s: F.struct(s["start"].alias("start"), F.get(names, s["rank"]).alias("kind"), s["end"].alias("end"), s["found"].alias("found")))
    return known.select(id_col, named.alias("secrets"))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: matches of each pattern, a digest of their positions, and all spans."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, labelled_strings(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), count("random"))
