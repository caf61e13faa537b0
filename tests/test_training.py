import numpy as np

from laterisk.plans import training as T


def _newton(X, y, w, iters=50):
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    s = np.where(y == 1, 1.0, -1.0)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        m = A @ beta
        p = 1.0 / (1.0 + np.exp(s * m))  # sigma(-s m)
        grad = -(A.T @ (w * s * p)) + reg @ beta
        hw = w * p * (1 - p)
        H = (A * hw[:, None]).T @ A + reg
        step = np.linalg.solve(H, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_fit_matches_newton_solution(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in T.logistic_fit(spark, sf001).collect()}
    pdf = T.standardised_history(spark, sf001, T.LOGISTIC_FEATURES).toPandas()
    y = pdf["is_delayed"].to_numpy()
    n, n1 = len(y), int(y.sum())
    w = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    beta = _newton(pdf[T.LOGISTIC_FEATURES].to_numpy(dtype=float), y, w)
    want = {"(intercept)": beta[0], **dict(zip(T.LOGISTIC_FEATURES, beta[1:]))}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= max(1e-4 * abs(want[k]), 1e-6), (k, got[k], want[k])


def test_logistic_fit_writes_its_model(spark, sf0001, tmp_path):
    from pyspark.ml.classification import LogisticRegressionModel

    found = {r.term: r.coefficient for r in T.logistic_fit(spark, sf0001, str(tmp_path)).collect()}
    (version,) = (tmp_path / "versions").iterdir()
    model = LogisticRegressionModel.load(str(version / "model"))
    assert found == {"(intercept)": model.intercept, **dict(zip(T.LOGISTIC_FEATURES, model.coefficients.toArray()))}


def test_fitted_state_roundtrip_counts(spark, sf001):
    from tests.oracle import assert_same

    assert_same(T.fitted_state_roundtrip(spark, sf001), T.FITTED_STATE_ROUNDTRIP_SQL, sf001, ["state_table"])


def test_feature_matrix_writes_no_copy_of_its_vectors(spark, sf0001, monkeypatch):
    written = []
    write = T.materialize
    monkeypatch.setattr(T, "materialize", lambda df: written.append(df.columns) or write(df))
    assert {"variant", "features"} <= set(T.feature_matrix(spark, sf0001).columns)
    assert written and not any("features" in columns for columns in written)
