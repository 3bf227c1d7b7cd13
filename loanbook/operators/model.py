"""Default-risk model learned from observed outcomes.

A regularised logistic regression on the five standardised numeric loan
fields: ``p = 1 / (1 + exp(-(b + sum_j w_j z_j)))`` with
``z = (x - mean) / stddev`` (sample deviation; ``z = 0`` for a constant
field), minimising the mean log-loss plus ``reg / 2 * sum_j w_j^2`` (the
intercept is not penalised).  Spark ML fits it distributedly (L-BFGS over
tree-aggregated gradients); with ``standardization=False`` its penalty is
exactly the one above.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import is_finite, keyed_uniform
from loanbook.operators import ranking

FEATURES = ("credit_score", "debt_to_income_ratio", "payment_history_score", "loan_amount", "interest_rate")
REG = 0.001


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose five model features are all neither NULL nor NaN."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & is_finite(f)
    return df.where(cond)


def training_rows(current_loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Current loans with a label and all features present; ``label`` = defaulted."""
    joined = current_loans.join(labels.select("loan_id", "defaulted"), "loan_id", "inner")
    return complete_rows(joined).withColumn("label", F.col("defaulted").cast("double"))


def _standardised(stats: dict) -> list:
    cols = []
    for f in FEATURES:
        mean, std = stats[f]
        z = F.lit(0.0) if not std else (F.col(f).cast("double") - F.lit(mean)) / F.lit(std)
        cols.append(z.alias(f"z_{f}"))
    return cols


def fit_default_model(train: DataFrame, reg: float = REG) -> DataFrame:
    """Fit the model; one row per term (``intercept`` then the features):
    coefficient, feature mean and stddev (NULL for the intercept), n_train.

    The feature moments are one aggregate row; the fit itself iterates over
    the cached training rows on the executors."""
    # The training rows come from a window and a join; keep the narrow
    # feature columns once instead of recomputing them for the moments and
    # again for the fit.
    narrow = train.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], F.col("label").cast("double"))
    narrow = narrow.persist()
    try:
        aggs = [F.count(F.lit(1)).alias("n")]
        for f in FEATURES:
            aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
        m = narrow.agg(*aggs).first()
        n = int(m["n"])
        stats = {f: (m[f"m_{f}"], m[f"s_{f}"]) for f in FEATURES}
        spark = train.sparkSession
        schema = "term string, coefficient double, mean double, stddev double, n_train bigint"
        if n == 0:
            return spark.createDataFrame([], schema)
        z = narrow.select(*_standardised(stats), "label")
        vec = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features").transform(z)
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=reg,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-12,
        )
        fitted = lr.fit(vec.select("features", "label"))
    finally:
        narrow.unpersist()
    rows = [("intercept", float(fitted.intercept), None, None, n)]
    rows += [
        (f, float(w), float(stats[f][0]), None if stats[f][1] is None else float(stats[f][1]), n)
        for f, w in zip(FEATURES, fitted.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, schema)


def probability_expr(coefficients: list) -> Column:
    """Default probability as a column expression from collected coefficient
    rows (six rows: a fixed-size model, not data)."""
    by_term = {r["term"]: r for r in coefficients}
    eta = F.lit(float(by_term["intercept"]["coefficient"]))
    for f in FEATURES:
        r = by_term[f]
        std = r["stddev"]
        z = F.lit(0.0) if not std else (F.col(f).cast("double") - F.lit(float(r["mean"]))) / F.lit(float(std))
        eta = eta + F.lit(float(r["coefficient"])) * z
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    # The true probability lies strictly inside (0, 1); for extreme inputs the
    # double result rounds to 0 or 1, so keep the nearest representable value inside.
    return F.least(F.greatest(p, F.lit(5e-324)), F.lit(1.0 - 2.0**-53))


def predict_default_probability(current_loans: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``(loan_id, default_probability)`` for every current loan with all five
    features present, labelled or not."""
    coefs = coefficients.collect()
    return complete_rows(current_loans).select("loan_id", probability_expr(coefs).alias("default_probability"))


def holdout_split(rows: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple:
    """Deterministic split by a keyed hash of loan_id (layout independent)."""
    u = keyed_uniform(seed, "holdout", F.col("loan_id"))
    return rows.where(u >= fraction), rows.where(u < fraction)


def holdout_evaluation(train_rows: DataFrame, fraction: float = 0.2, seed: int = 7, bins: int = 10) -> DataFrame:
    """Fit on the training share, score the held-out loans and report
    discrimination (AUC, Gini) and calibration (Brier score, log-loss, mean
    predicted against observed rate, and per fixed-width probability bin).
    Rows: ``(metric, bin, value)``; ``bin`` is NULL for whole-sample metrics."""
    train, test = holdout_split(train_rows, fraction, seed)
    coefs = fit_default_model(train).collect()
    scored = test.select("loan_id", "label", probability_expr(coefs).alias("p"))
    eps = 1e-15
    pc = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    overall = scored.agg(
        F.count(F.lit(1)).cast("double").alias("n_test"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier_score"),
        F.avg(-(F.col("label") * F.log(pc) + (1 - F.col("label")) * F.log(1 - pc))).alias("log_loss"),
        F.avg("p").alias("mean_predicted"),
        F.avg("label").alias("observed_rate"),
    )
    n_train = float(coefs[0]["n_train"]) if coefs else 0.0
    auc = ranking.auc(scored.withColumn("y", F.col("label").cast("int")), "p", "y")
    # The AUC is a one-row aggregate: attach it as a scalar subquery, not a join.
    discrimination = auc.select(F.struct("auc", "gini")).scalar()
    metrics = overall.withColumn("_d", discrimination).select("*", "_d.auc", "_d.gini")
    names = ["n_test", "brier_score", "log_loss", "mean_predicted", "observed_rate", "auc", "gini"]
    whole = metrics.select(
        F.inline(
            F.array(
                F.struct(F.lit("n_train").alias("metric"), F.lit(None).cast("int").alias("bin"), F.lit(n_train).alias("value")),
                *[F.struct(F.lit(k).alias("metric"), F.lit(None).cast("int").alias("bin"), F.col(k).cast("double").alias("value")) for k in names],
            )
        )
    )
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    per_bin = scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("p").alias("predicted"), F.avg("label").alias("observed")
    )
    calib = per_bin.select(
        F.inline(
            F.array(
                F.struct(F.lit("calibration_n").alias("metric"), F.col("bin"), F.col("n").alias("value")),
                F.struct(F.lit("calibration_predicted").alias("metric"), F.col("bin"), F.col("predicted").alias("value")),
                F.struct(F.lit("calibration_observed").alias("metric"), F.col("bin"), F.col("observed").alias("value")),
            )
        )
    )
    return whole.unionByName(calib)
