"""The default model against a brute-force Newton solve of the same objective."""

import numpy as np

from loanbook.operators import model
from loanbook.plans import book


def _newton(X, y, reg):
    n, k = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(k + 1)
    P = np.diag([0.0] + [reg] * k)
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = A.T @ (p - y) / n + P @ beta
        H = (A.T * (p * (1 - p))) @ A / n + P
        step = np.linalg.solve(H, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_fit_matches_newton(spark, tdir, tmp_path):
    coefs = book.fit_default_model(spark, tdir, str(tmp_path / "coefficients.parquet"))
    rows = {r.term: r for r in coefs.collect()}
    train = model.training_rows(book.current_book(spark, tdir), book.labels(spark, tdir)).toPandas()
    X = train[list(model.FEATURES)].to_numpy(dtype=float)
    mu, sd = X.mean(axis=0), X.std(axis=0, ddof=1)
    Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1), 0.0)
    beta = _newton(Z, train["label"].to_numpy(dtype=float), model.REG)
    assert rows["intercept"].n_train == len(train)
    assert abs(rows["intercept"].coefficient - beta[0]) < 1e-4
    for j, f in enumerate(model.FEATURES):
        assert abs(rows[f].coefficient - beta[j + 1]) < 1e-4
        assert abs(rows[f].mean - mu[j]) < 1e-6 * max(1, abs(mu[j]))


def test_predictions_in_open_interval(spark, tdir):
    preds = book.predict_default_probability(spark, tdir)
    stats = preds.agg({"default_probability": "min"}).first()[0], preds.agg({"default_probability": "max"}).first()[0]
    assert 0 < stats[0] <= stats[1] < 1
    assert preds.count() == preds.select("loan_id").distinct().count()


def test_holdout_evaluation(spark, tdir):
    rows = book.default_model_holdout_evaluation(spark, tdir).collect()
    metrics = {r.metric: r.value for r in rows if r.bin is None}
    assert {"n_train", "n_test", "auc", "brier_score", "log_loss"} <= set(metrics)
    assert metrics["n_test"] > 0 and 0 <= metrics["brier_score"] <= 1
