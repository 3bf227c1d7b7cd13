"""Rank statistics: exact area under the ROC curve, computed distributedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.workspace import checkpoint_base


def auc(scored: DataFrame, score_col: str, label_col: str, buckets: int | None = None) -> DataFrame:
    """Exact AUC of ``score_col`` for binary ``label_col`` (1 positive): the
    fraction of (positive, negative) pairs where the positive scores higher,
    ties counting one half.  One row: ``n_pos, n_neg, auc, gini``.

    Rows are first reduced to one row per distinct score (a hot score is one
    row).  Distinct scores are cut into ``buckets`` value ranges at
    approximate quantiles; negatives below each score are the negatives of
    lower buckets (a running total over ``buckets`` rows) plus the lower
    scores within its own bucket (a window per bucket).  No step moves all
    rows to one task, and the result is exact whatever the cut points.
    By default there are as many ranges as the session has shuffle partitions, at least 16."""
    buckets = buckets or max(16, int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    # Three branches read the per-score table (cut points, range totals,
    # in-range running totals).  Checkpointing it to the shared checkpoint
    # folder computes the upstream joins once and cuts the lineage.
    checkpoint_base(scored.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_score.agg(F.percentile_approx("s", probs, 10000).alias("c")).scalar()
    with_cuts = per_score.withColumn("_cuts", F.coalesce(cuts, F.array().cast("array<double>")))
    with_bucket = with_cuts.withColumn("b", F.size(F.filter("_cuts", lambda c: c < F.col("s")))).drop("_cuts")
    totals = with_bucket.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = totals.select(
        "b",
        F.coalesce(
            F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("neg_before"),
    )
    w = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_bucket.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    joined = ranked.join(F.broadcast(offsets), "b")
    agg = joined.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
    )
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    a = F.when(defined, F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select("n_pos", "n_neg", a.alias("auc"), (a * 2 - 1).alias("gini"))
