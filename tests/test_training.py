"""Training: the logistic fit is the objective's minimiser; forest laws hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from propensity.models import training as ml
from propensity.operators.indexing import fit_dictionary
from propensity.operators.metrics import binary_quality, majority_weighted_f1


def made_leads(spark, n: int = 600, seed: int = 3):
    rng = np.random.default_rng(seed)
    age = rng.integers(18, 61, n)
    salary = rng.integers(15, 151, n) * 1000
    gender = rng.choice(["Female", "Male", "male", None], n, p=[0.45, 0.45, 0.05, 0.05])
    code = np.array([{"Female": 0, "Male": 1, "male": 2}.get(g, 3) for g in gender])
    margin = -9 + 0.18 * age + 0.00003 * salary + 0.2 * (code == 1) + rng.normal(0, 1, n)
    purchased = (margin > 0).astype(int)
    rows = [(int(i), g, int(a), int(s), int(p)) for i, (g, a, s, p) in enumerate(zip(gender, age, salary, purchased))]
    df = spark.createDataFrame(rows, "user_id long, gender string, age int, estimated_salary int, purchased int")
    return df.withColumn("label", F.col("purchased").cast("double"))


def proximal_gradient_fit(x: np.ndarray, y: np.ndarray, l1: float = 0.016, l2: float = 0.002, iters: int = 20000):
    """Elastic-net logistic regression by accelerated proximal gradient.

    Penalties apply to weights of features divided by their sample standard
    deviation; the intercept is free. Returns (intercept, weights) in the
    original units.
    """
    sigma = x.std(axis=0, ddof=1)
    scale = np.where(sigma > 0, sigma, 1.0)
    z = x / scale
    mean = z.mean(axis=0)
    zc = z - mean
    n, d = zc.shape
    a = np.hstack([np.ones((n, 1)), zc])
    lipschitz = np.linalg.eigvalsh(a.T @ a / n).max() / 4 + 2 * l2
    step = 1 / lipschitz
    theta = np.zeros(d + 1)
    prev = theta.copy()
    for k in range(1, iters + 1):
        look = theta + (k - 1) / (k + 2) * (theta - prev)
        p = 1 / (1 + np.exp(-(a @ look)))
        grad = a.T @ (p - y) / n
        grad[1:] += 2 * l2 * look[1:]
        nxt = look - step * grad
        nxt[1:] = np.sign(nxt[1:]) * np.maximum(np.abs(nxt[1:]) - step * l1, 0)
        nxt[1:][sigma == 0] = 0
        prev, theta = theta, nxt
    v = theta[1:]
    return theta[0] - mean @ v, v / scale


def test_logistic_fit_is_the_elastic_net_minimiser(spark):
    df = made_leads(spark)
    dictionary = fit_dictionary(df, "gender")
    model = ml.fit_logistic(df, dictionary)
    terms = {r.term: r.weight for r in ml.logistic_terms(spark, model).collect()}
    pdf = df.toPandas()
    codes = pdf["gender"].map({g: i for i, g in enumerate(dictionary.labels)}).fillna(dictionary.size)
    x = np.column_stack([pdf["age"], pdf["estimated_salary"], codes]).astype(float)
    intercept, weights = proximal_gradient_fit(x, pdf["purchased"].to_numpy(float))
    expected = dict(zip(ml.TERMS, [intercept, *weights]))
    for term, value in expected.items():
        assert terms[term] == pytest.approx(value, rel=1e-3, abs=1e-6), term


def test_forest_obeys_its_laws_and_beats_the_majority(spark):
    df = made_leads(spark, n=900, seed=11)
    train, holdout = df.where(F.col("user_id") % 10 < 7), df.where(F.col("user_id") % 10 >= 7)
    model = ml.fit_forest(train, fit_dictionary(train, "gender"))
    shape = ml.forest_shape(spark, model).collect()
    assert len(shape) == ml.FOREST_TREES
    assert all(r.depth <= ml.FOREST_MAX_DEPTH and r.nodes == 2 * r.leaves - 1 for r in shape)
    scored = ml.score(model, holdout)
    sums = scored.select(F.aggregate(vector_to_array(F.col("probability")), F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    quality = binary_quality(scored, "purchased", "predicted").first()
    n1 = holdout.where("purchased = 1").count()
    assert quality.weighted_f1 > majority_weighted_f1(quality.n - n1, n1)


def test_saved_pipeline_scores_identically(spark, tmp_path):
    df = made_leads(spark, n=300, seed=5)
    model = ml.fit_logistic(df, fit_dictionary(df, "gender"))
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    unseen = df.withColumn("gender", F.when(F.col("user_id") % 7 == 0, F.lit("unknown")).otherwise(F.col("gender")))
    a = ml.score(model, unseen).select("user_id", "prob_buy", "predicted")
    b = ml.score(again, unseen).select("user_id", F.col("prob_buy").alias("p2"), F.col("predicted").alias("c2"))
    joined = a.join(b, "user_id").collect()
    assert len(joined) == 300
    assert all(abs(r.prob_buy - r.p2) < 1e-12 and r.predicted == r.c2 for r in joined)


def test_train_evaluate_on_leads_beats_majority(spark, small_dir):
    from propensity.plans import training

    for job in (training.train_evaluate_logistic, training.train_evaluate_forest):
        row = job(spark, small_dir).first()
        n1 = row.holdout_buyers
        assert row.weighted_f1 > majority_weighted_f1(row.holdout_rows - n1, n1)


def proximal_gradient_multinomial(x, y, classes, l1=0.016, l2=0.002, iters=30000):
    """Multinomial elastic-net logistic regression by accelerated proximal gradient.

    Same penalty as the binomial solver, over all class weights; intercepts
    free and reported centred to sum zero.
    """
    sigma = x.std(axis=0, ddof=1)
    scale = np.where(sigma > 0, sigma, 1.0)
    z = x / scale
    mean = z.mean(axis=0)
    zc = z - mean
    n, d = zc.shape
    onehot = np.eye(classes)[y]
    a = np.hstack([np.ones((n, 1)), zc])
    step = 1 / (np.linalg.eigvalsh(a.T @ a / n).max() + 2 * l2)
    theta = np.zeros((d + 1, classes))
    prev = theta.copy()
    for k in range(1, iters + 1):
        look = theta + (k - 1) / (k + 2) * (theta - prev)
        m = a @ look
        p = np.exp(m - m.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        grad = a.T @ (p - onehot) / n
        grad[1:] += 2 * l2 * look[1:]
        nxt = look - step * grad
        nxt[1:] = np.sign(nxt[1:]) * np.maximum(np.abs(nxt[1:]) - step * l1, 0)
        prev, theta = theta, nxt
    w = theta[1:] / scale[:, None]
    b = theta[0] - mean @ theta[1:]
    return b - b.mean(), w


def test_multinomial_fit_is_the_elastic_net_minimiser(spark):
    df = made_leads(spark, n=500, seed=21)
    # Made-up third class: a few rows relabelled so that all three classes occur.
    df = df.withColumn("label3", F.when(F.col("user_id") % 9 == 0, 2.0).otherwise(F.col("label")))
    dictionary = fit_dictionary(df, "gender")
    model = ml.fit_logistic(df, dictionary, family="multinomial", label_col="label3")
    got = {(r.class_index, r.term): r.weight for r in ml.logistic_terms(spark, model).collect()}
    pdf = df.toPandas()
    codes = pdf["gender"].map({g: i for i, g in enumerate(dictionary.labels)}).fillna(dictionary.size)
    x = np.column_stack([pdf["age"], pdf["estimated_salary"], codes]).astype(float)
    b, w = proximal_gradient_multinomial(x, pdf["label3"].to_numpy(int), 3)
    for c in range(3):
        expected = dict(zip(ml.TERMS, [b[c], *w[:, c]]))
        for term, value in expected.items():
            assert got[(c, term)] == pytest.approx(value, rel=1e-3, abs=1e-6), (c, term)
