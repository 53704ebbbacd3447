"""Backtests, tuning and retraining on made-up leads."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_resume import LEADS, OUTCOMES, add
from test_training import made_leads

from propensity.models import training as ml
from propensity.models.features import with_label
from propensity.operators.indexing import fit_dictionary
from propensity.plans import selection

MONTHS = [datetime(2025, 1, 5), datetime(2025, 2, 5), datetime(2025, 4, 5)]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """600 customers captured in three months; every fourth row comes three times."""
    folder = str(tmp_path_factory.mktemp("selection"))
    found = made_leads(spark, 600).collect()
    rows = [
        (r.user_id, r.gender, r.age, r.estimated_salary, r.purchased, "A", "web", MONTHS[r.user_id % 3], None) for r in found
    ]
    rows = rows + 2 * rows[::4] + [(999, "Male", None, 1, 1, "A", "web", MONTHS[0], None)]
    add(spark, folder, "leads", rows, LEADS)
    flipped = [(r.user_id, r.user_id, 1 - r.purchased, None, "crm", MONTHS[2] + timedelta(days=9)) for r in found]
    add(spark, folder, "outcomes", flipped, OUTCOMES)
    return folder


@pytest.fixture
def kept(monkeypatch):
    """The models that a job saves."""
    saved = []
    monkeypatch.setattr(selection, "keep_model", lambda spark, trained, job: saved.append(trained))
    return saved


def test_backtest_equals_a_fit_on_single_rows(spark, data):
    found = selection.backtest_by_month(spark, data).orderBy("month").collect()
    leads = with_label(spark.read.parquet(f"{data}/leads.parquet").where("age IS NOT NULL"))
    assert [str(r.month) for r in found] == ["2025-01-01", "2025-02-01", "2025-04-01"]
    assert found[0].accuracy is None and found[0].weighted_f1 is None
    assert [r.train_rows for r in found] == [0, found[0].test_rows, found[0].test_rows + found[1].test_rows]
    for row, month in list(zip(found, MONTHS, strict=True))[1:]:
        train, test = leads.where(F.col("captured_at") < month), leads.where(F.col("captured_at") == month)
        scored = ml.score(ml.fit_logistic(train, fit_dictionary(train, "gender")), test).toPandas()
        right = (scored.predicted == scored.purchased) | scored.prob_buy.between(0.49, 0.51)
        wrong = (scored.predicted != scored.purchased) | scored.prob_buy.between(0.49, 0.51)
        assert (row.test_rows, row.test_buyers) == (len(scored), scored.purchased.sum())
        assert 1 - wrong.mean() <= row.accuracy <= right.mean()


def test_backtest_without_buyers_has_no_quality(spark, tmp_path):
    rows = [(i, "Male", 30 + i, 100, 0, "A", "web", MONTHS[i % 3], None) for i in range(9)]
    add(spark, tmp_path, "leads", rows, LEADS)
    found = selection.backtest_by_month(spark, str(tmp_path)).collect()
    assert sorted((r.train_rows, r.test_rows, r.accuracy, r.weighted_f1) for r in found) == [
        (0, 3, None, None), (3, 3, None, None), (6, 3, None, None)
    ]


def test_tuning_predicts_each_row_once_and_keeps_the_best(spark, data, kept):
    settings = [selection.Setting("logistic", 5.0, 0.8), selection.Setting("logistic", 0.02, 0.8), selection.Setting("forest", max_depth=3)]
    found = selection.tune_models(spark, data, settings).collect()
    rows = kept[0].train.count()
    assert [(r.model, r.reg_param, r.max_depth, r.rows) for r in found] == [
        ("logistic", 5.0, None, rows), ("logistic", 0.02, None, rows), ("forest", None, 3, rows)
    ]
    assert [r.best for r in found].count(True) == 1
    assert next(r for r in found if r.best).weighted_f1 == max(r.weighted_f1 for r in found)
    assert found[0].weighted_f1 < found[1].weighted_f1  # such a penalty leaves no weights
    assert ml.score(kept[0].model, kept[0].holdout.where("age IS NOT NULL")).count()


def test_trees_from_counted_rows_predict_like_a_forest_from_single_rows(spark):
    rows = with_label(made_leads(spark, 3000).where("age IS NOT NULL AND estimated_salary IS NOT NULL"))
    counted = rows.groupBy("gender", "age", "estimated_salary", "purchased", "label").agg(F.count("*").alias("rows"))
    counted = counted.withColumn("drawn", ml.draws("rows")).localCheckpoint()
    drawn = counted.select(F.sum(F.aggregate("drawn", F.lit(0.0), lambda a, b: a + b)) / F.sum("rows")).first()[0]
    assert drawn == pytest.approx(ml.FOREST_TREES, rel=0.05)
    dictionary = fit_dictionary(rows, "gender")
    trees = ml.score_trees(ml.fit_trees(counted, dictionary, 4), rows).toPandas()
    forest = ml.score(ml.fit_forest(rows, dictionary, max_depth=4), rows).toPandas()
    assert abs((trees.predicted == trees.purchased).mean() - (forest.predicted == forest.purchased).mean()) < 0.03


def test_tuning_grows_one_forest_from_single_rows(spark, data, kept, monkeypatch):
    grown, fit = [], ml.fit_forest
    monkeypatch.setattr(ml, "fit_forest", lambda *args, **named: grown.append(1) or fit(*args, **named))
    selection.tune_models(spark, data, [selection.Setting("forest", max_depth=2)])
    assert len(grown) == len(kept) == 1


def test_retraining_keeps_the_model_that_knows_the_outcomes(spark, data, kept):
    current, updated = sorted(selection.retrain_with_outcomes(spark, data).collect())
    assert (current.model, current.keep, updated.model, updated.keep) == ("current", False, "updated", True)
    assert current.holdout_rows == updated.holdout_rows and current.train_rows == updated.train_rows
    assert updated.weighted_f1 > 0.7 > 0.4 > current.weighted_f1  # every outcome is the opposite of the lead's
    assert kept[0].train.where("purchased = updated").count() == updated.train_rows
