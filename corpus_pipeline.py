"""Turn the raw ``documents`` table into token shards for training.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.decontamination import without_items
from loanbook.llm.language_id import in_known_language
from loanbook.llm.mixing import mixture
from loanbook.llm.prob_minhash import without_near_duplicates
from loanbook.llm.tables import documents, stored
from loanbook.llm.token_shards import default_tokenizer, tokenized


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return in_known_language(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_items(docs, documents(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what the mix wants; repeated documents are repeated rows."""
    return mixture(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return each document's place in them."""
    return tokenized(docs, default_tokenizer())


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", distinct),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("token shards", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
