"""Access to the loan tables of one folder, and the shared work folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``loan_records`` (raw loan rows, the largest table), ``batch_manifest``,
``loan_changes``, ``loan_outcomes`` and the small configuration tables
``rule_sets`` and ``risk_bands``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook.workspace import checkpoint_base, shared_work_dir


LOAN_RECORD_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_amount",
    "interest_rate",
    "start_date",
    "end_date",
    "payment_frequency",
    "loan_purpose",
    "credit_score",
    "debt_to_income_ratio",
    "payment_history_score",
    "batch_id",
    "received_at",
)

LOAN_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("payment_frequency", T.StringType()),
        T.StructField("loan_purpose", T.StringType()),
        T.StructField("credit_score", T.DoubleType()),
        T.StructField("debt_to_income_ratio", T.DoubleType()),
        T.StructField("payment_history_score", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder (Parquet, schema from the files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "loan_records")
