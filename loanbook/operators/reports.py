"""Portfolio reports over a scored loan table.

Every report is a partial + final aggregate: executors reduce their rows to
one row per group before the shuffle, so the shuffle volume is bounded by
the number of groups (bands, purposes, months), not by the row count.
Money sums skip NULL and NaN amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import finite, large_money, money, money_sum, month_label, readable_date, round_half_even, total_money
from loanbook.operators.scoring import band_rank_expr
from loanbook.rules import DEFAULT_BANDS

CORRELATION_FIELDS = (
    "loan_amount",
    "interest_rate",
    "credit_score",
    "debt_to_income_ratio",
    "risk_score",
    "loan_duration_days",
)


def start_month(df: DataFrame, col: str = "month") -> DataFrame:
    """Add the ``yyyy-MM`` month of the readable start date (NULL if none)."""
    return df.withColumn(col, month_label(readable_date("start_date")))


def risk_distribution(scored: DataFrame, band_col: str = "risk_category") -> DataFrame:
    """Rows per band that occurs."""
    return scored.groupBy(band_col).agg(F.count(F.lit(1)).alias("n_rows"))


def risk_share(scored: DataFrame) -> DataFrame:
    """Rows per band and the band's share of all rows.

    The share's denominator is a window over the aggregated bands (a handful
    of rows), not over the loan rows."""
    dist = risk_distribution(scored)
    return dist.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def _money_sum(c: str = "loan_amount") -> Column:
    return money_sum(c)


def portfolio_summary(scored: DataFrame) -> DataFrame:
    """One summary row: ``total_loans``, ``risk_distribution`` (band -> rows),
    ``avg_loan_duration``, ``total_loan_value`` and ``report_time``.

    One scan: rows are reduced to one row per band, then folded into the
    single summary row.  An empty table still gives one row."""
    per_band = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loan_duration_days").alias("dur_sum"),
        F.count("loan_duration_days").alias("dur_n"),
        F.sum(money("loan_amount")).alias("amount"),
        F.sum(large_money("loan_amount")).alias("large"),
    )
    return per_band.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_loans"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("risk_category", "n")))).alias(
            "risk_distribution"
        ),
        (F.sum("dur_sum") / F.sum("dur_n")).alias("avg_loan_duration"),
        total_money(F.sum("amount"), F.sum("large")).alias("total_loan_value"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("report_time"),
    )


def amount_pivot(scored: DataFrame) -> DataFrame:
    """Mean amount per (band, purpose) cell, rounded half-even to 2 decimals;
    rows with a NULL purpose or a NULL/NaN amount are left out, and empty
    cells are absent.  Purposes compare exactly."""
    kept = scored.where(F.col("loan_purpose").isNotNull() & F.col("loan_amount").isNotNull() & ~F.isnan("loan_amount"))
    return kept.groupBy("risk_category", "loan_purpose").agg(
        round_half_even(F.avg("loan_amount"), 2).alias("mean_amount")
    )


def amount_pivot_wide(scored: DataFrame, purposes) -> DataFrame:
    """The same cells as a heat-map table for the given purposes: bands as
    rows, purposes as columns in code-point order.

    The purposes are an explicit list (for example the canonical ones): free
    text makes the distinct purposes grow with the data, so discovering them
    would pull an unbounded list to the driver and an unbounded number of
    columns; :func:`amount_pivot` is the long form that scales."""
    kept = scored.where(F.col("loan_purpose").isin(*purposes) & F.col("loan_amount").isNotNull() & ~F.isnan("loan_amount"))
    g = kept.groupBy("risk_category")
    return g.pivot("loan_purpose", sorted(purposes)).agg(round_half_even(F.avg("loan_amount"), 2))


def monthly_metrics(scored: DataFrame) -> DataFrame:
    """Per start month, in month order: total amount lent (0 when every amount
    is missing), mean finite risk score and mean duration."""
    with_month = start_month(scored).where(F.col("month").isNotNull())
    return (
        with_month.groupBy("month")
        .agg(
            F.coalesce(_money_sum(), F.lit(0.0)).alias("total_loan_amount"),
            F.avg(finite(F.col("risk_score"))).alias("avg_risk_score"),
            F.avg("loan_duration_days").alias("avg_loan_duration"),
        )
        .orderBy("month")
    )


def cumulative_monthly_value(monthly: DataFrame) -> DataFrame:
    """Amount per month with its running total in month order.

    The running total is a window over the already aggregated months, whose
    count is bounded by the calendar, not by the data."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = total_money(F.sum(money("total_loan_amount")).over(w), F.sum(large_money("total_loan_amount")).over(w))
    return monthly.select("month", "total_loan_amount", running.alias("cumulative_amount"))


def monthly_risk_distribution(scored: DataFrame) -> DataFrame:
    """Rows and amount lent per (start month, band)."""
    with_month = start_month(scored).where(F.col("month").isNotNull())
    return with_month.groupBy("month", "risk_category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(_money_sum(), F.lit(0.0)).alias("total_loan_amount")
    )


def risk_distribution_by_purpose(scored: DataFrame) -> DataFrame:
    """Rows per (purpose, band); a NULL purpose is its own group."""
    return scored.groupBy("loan_purpose", "risk_category").agg(F.count(F.lit(1)).alias("n_rows"))


def score_histogram(scored: DataFrame, width: float = 50.0) -> DataFrame:
    """Rows per fixed-width score bucket ``[start, start + width)``; NULL and
    NaN scores share the NULL bucket."""
    s = finite(F.col("risk_score"))
    bucket = (F.floor(s / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return scored.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_rows"))


def _pattern_sums(df: DataFrame, keys: list, fields) -> DataFrame:
    """Rows grouped by which fields are present (NULL and NaN are missing; at
    most 2^k patterns): count, means, variances, covariances, minima and
    maxima per pattern.  Within a pattern every pair of present fields is
    complete, so these few rows hold all pairwise-complete statistics, and
    the per-row work is one narrow aggregate with no row expansion."""
    vals = [finite(F.col(f).cast("double")) for f in fields]
    mask = sum((F.when(v.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, v in enumerate(vals)), F.lit(0))
    pre = df.select(*keys, mask.alias("mask"), *[v.alias(f"v{i}") for i, v in enumerate(vals)])
    k = len(fields)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        x = F.col(f"v{i}")
        aggs += [F.avg(x).alias(f"s{i}"), F.var_pop(x).alias(f"q{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    for i in range(k):
        for j in range(i + 1, k):
            aggs.append(F.covar_pop(F.col(f"v{i}"), F.col(f"v{j}")).alias(f"c{i}_{j}"))
    return pre.groupBy(*keys, "mask").agg(*aggs)


def _pair_correlations(patterns: DataFrame, keys: list, fields) -> DataFrame:
    """Pearson correlation per group and ordered field pair from the pattern
    rows: a pair's statistics are the sums over the patterns holding both
    fields.  A field is constant over the pair's rows exactly when its
    minimum equals its maximum there; the diagonal is exactly 1 where
    defined.  Only the pattern rows (at most 2^k per group) are expanded."""
    k = len(fields)
    entries = []
    for i in range(k):
        for j in range(i, k):
            both = (F.col("mask").bitwiseAND(F.lit((1 << i) | (1 << j)))) == F.lit((1 << i) | (1 << j))
            cross = F.col(f"q{i}") if i == j else F.col(f"c{i}_{j}")
            parts = {
                "n": F.col("n"), "sx": F.col(f"s{i}"), "sy": F.col(f"s{j}"), "sxx": F.col(f"q{i}"),
                "syy": F.col(f"q{j}"), "sxy": cross, "lox": F.col(f"lo{i}"), "hix": F.col(f"hi{i}"),
                "loy": F.col(f"lo{j}"), "hiy": F.col(f"hi{j}"),
            }
            entries.append(
                F.struct(
                    F.lit(i).alias("i"),
                    F.lit(j).alias("j"),
                    *[F.when(both, v).alias(name) for name, v in parts.items()],
                )
            )
    pairs = patterns.select(*keys, F.inline(F.array(*entries)))
    # Means enter relative to one pattern's mean, so that large offsets don't cancel digits.
    pair = Window.partitionBy(*keys, "i", "j")
    dx, dy = F.col("sx") - F.min("sx").over(pair), F.col("sy") - F.min("sy").over(pair)
    centred = pairs.withColumn("dx", dx).withColumn("dy", dy)
    n_col = F.col("n")
    g = centred.groupBy(*keys, "i", "j").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.sum(n_col * F.col("dx")).alias("sx"),
        F.sum(n_col * F.col("dy")).alias("sy"),
        F.sum(n_col * (F.col("sxx") + F.col("dx") * F.col("dx"))).alias("sxx"),
        F.sum(n_col * (F.col("syy") + F.col("dy") * F.col("dy"))).alias("syy"),
        F.sum(n_col * (F.col("sxy") + F.col("dx") * F.col("dy"))).alias("sxy"),
        (F.min("lox") < F.max("hix")).alias("vx"),
        (F.min("loy") < F.max("hiy")).alias("vy"),
    )
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.greatest(F.col("sxx") - F.col("sx") * F.col("sx") / n, F.lit(0.0))
    cyy = F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / n, F.lit(0.0))
    measured = ~F.isnan("sxx") & ~F.isnan("syy")  # infinite values have no correlation
    varies = measured & (F.col("n") >= 2) & F.coalesce(F.col("vx") & F.col("vy"), F.lit(False))
    # The diagonal is 1 whenever the field varies; off the diagonal the
    # co-moments must also be representable (|x| far from under/overflow).
    corr = F.when(F.col("i") == F.col("j"), F.when(varies, F.lit(1.0))).otherwise(
        F.when(varies & (cxx > 0) & (cyy > 0), F.least(F.greatest(cxy / F.sqrt(cxx * cyy), F.lit(-1.0)), F.lit(1.0)))
    )
    names = F.array(*[F.lit(f) for f in fields])
    ordered = g.select(
        *keys,
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                    F.struct(F.col("j").alias("a"), F.col("i").alias("b")),
                )
            )
        ).alias("p"),
        corr.cast("double").alias("correlation"),
    )
    return ordered.select(
        *keys,
        F.element_at(names, F.col("p.a") + 1).alias("field_x"),
        F.element_at(names, F.col("p.b") + 1).alias("field_y"),
        "correlation",
    )


def _empty_pattern(patterns: DataFrame) -> DataFrame:
    """One pattern row with no field present: it adds nothing to any pair,
    but makes every pair a group, so an empty table still yields the whole
    matrix (of NULLs)."""
    spark = patterns.sparkSession
    cols = [
        (F.lit(0) if name in ("mask", "n") else F.lit(None)).cast(dtype).alias(name) for name, dtype in patterns.dtypes
    ]
    return spark.range(1).select(*cols)


def correlation_matrix(scored: DataFrame, fields=CORRELATION_FIELDS) -> DataFrame:
    """Pearson correlation of every ordered field pair over the rows where both
    values are neither NULL nor NaN; NULL below two rows or for a constant
    field.  The diagonal is exactly 1 where defined; every pair has a row,
    also for an empty table."""
    patterns = _pattern_sums(scored, [], fields)
    return _pair_correlations(patterns.unionByName(_empty_pattern(patterns)), [], fields)


def correlation_by_purpose(scored: DataFrame, fields=CORRELATION_FIELDS) -> DataFrame:
    """The correlation matrix per non-NULL loan purpose (exact text); the
    pattern sums combine map-side per purpose, so a dominant purpose costs no
    more than the others."""
    kept = scored.where(F.col("loan_purpose").isNotNull())
    return _pair_correlations(_pattern_sums(kept, ["loan_purpose"], fields), ["loan_purpose"], fields)


def band_counts_columns(bands=DEFAULT_BANDS, band_col: str = "risk_category") -> list:
    """``n_low``, ``n_medium``, ``n_high`` style counts for the default bands."""
    names = ["n_low", "n_medium", "n_high"]
    return [F.count_if(F.col(band_col) == F.lit(label)).alias(n) for label, n in zip(bands.labels, names)]


def summary_by_source(scored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows, total value and band counts per source system of the delivering
    batch (NULL for batches missing from the manifest).

    Loan rows are first reduced to one row per batch; only those per-batch
    partials are joined to the manifest (one row per batch), so the join can
    neither drop nor duplicate loan rows and moves little data."""
    per_batch = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(money("loan_amount")).alias("amount"),
        F.sum(large_money("loan_amount")).alias("large"),
        *band_counts_columns(),
    )
    joined = per_batch.join(manifest.select("batch_id", "source_system"), "batch_id", "left")
    return joined.groupBy("source_system").agg(
        F.sum("n_rows").alias("n_rows"),
        total_money(F.sum("amount"), F.sum("large")).alias("total_loan_value"),
        F.sum("n_low").alias("n_low"),
        F.sum("n_medium").alias("n_medium"),
        F.sum("n_high").alias("n_high"),
    )


def worst_band(band_col: str = "risk_category", bands=DEFAULT_BANDS) -> Column:
    """Aggregate: the highest band label in band order."""
    rank = F.max(band_rank_expr(F.col(band_col), bands))
    expr = None
    for i, label in enumerate(bands.labels, start=1):
        expr = F.when(rank == i, F.lit(label)) if expr is None else expr.when(rank == i, F.lit(label))
    return expr
