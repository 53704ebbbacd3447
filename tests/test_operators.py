"""Operators on small hand-made tables, including repeated and null keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensity.operators.dedupe import latest_per_key
from propensity.operators.indexing import encode, fit_dictionary, label_index
from propensity.operators.joins import skew_safe_join, tasks_for
from propensity.operators.metrics import binary_quality, majority_weighted_f1
from propensity.operators.profile import column_profile
from propensity.operators.reconcile import pair_predictions, reconcile


def test_latest_per_key_orders_with_nulls_lowest(spark):
    rows = [
        (1, 10, None, "a"),
        (1, 10, 5, "b"),
        (1, 9, 99, "c"),
        (2, None, 1, "d"),
        (2, 3, None, "e"),
        (3, 1, 1, "f"),
        (3, 1, 1, "f"),
    ]
    df = spark.createDataFrame(rows, "k int, t int, u int, v string")
    got = {r.k: (r.t, r.u, r.v, r.n) for r in latest_per_key(df, ["k"], ["t", "u"], [F.count("*").alias("n")]).collect()}
    assert got == {1: (10, 5, "b", 3), 2: (3, None, "e", 2), 3: (1, 1, "f", 2)}


def test_skew_safe_join_equals_plain_join(spark):
    big = [(7, i) for i in range(300)] + [(k, k) for k in range(20)] + [(None, 1)]
    small = [(7, "hot"), (7, "hot2"), (3, "x"), (None, "n"), (99, "y")]
    left = spark.createDataFrame(big, "key int, payload int")
    right = spark.createDataFrame(small, "key int, tag string")
    def rows(df):
        return sorted((tuple((v is None, v) for v in r) for r in df.collect()))

    for how in ("inner", "left"):
        plain = rows(left.join(right, "key", how))
        forced = rows(skew_safe_join(left, right, "key", how=how, keys=[7]))
        found = rows(skew_safe_join(left, right, "key", how=how, min_share=0.05))
        assert forced == plain
        assert found == plain


def test_join_tasks_stay_small(spark):
    """Narrow rows, with and without a key, are spread over tasks by their number."""
    left = spark.range(40_000).selectExpr("if(id % 4 = 0, null, if(id % 4 = 1, 7, id)) AS key", "id")
    right = spark.range(40_000).toDF("key")
    tasks = tasks_for(left, right, rows_per_task=4000)
    assert tasks >= 20
    joined = skew_safe_join(left, right.repartition(tasks, "key"), "key", "left", keys=[7], salt_by=["id"], tasks=tasks)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and len(sizes) > 20 and max(sizes) < 10_000


def test_reconcile_keeps_distinct_rows_and_drops_null_keys(spark):
    leads = spark.createDataFrame(
        [(1, "F", 30, 100, 1), (2, "M", 40, 200, 0), (3, "F", 50, 300, 1), (None, "M", 1, 1, 1)],
        "user_id long, gender string, age int, estimated_salary int, purchased int",
    )
    predictions = spark.createDataFrame(
        [(1, 0, 10), (1, 0, 11), (2, 0, 12), (2, 1, 13), (4, 1, 14), (None, 1, 15)],
        "user_id long, predicted int, request_id long",
    )
    got = sorted((r.user_id, r.predicted) for r in reconcile(leads, predictions).collect())
    assert got == [(1, 0), (2, 0), (2, 1)]
    paired = pair_predictions(leads, predictions)
    assert sorted((r.user_id, r.request_id) for r in paired.collect()) == [(1, 10), (1, 11), (2, 12), (2, 13)]


def _expand(tn, fp, fn, tp):
    return [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp


@pytest.mark.parametrize(
    "counts, f1, accuracy",
    [
        ((72, 6, 11, 28), 0.8519810544825435, 0.8547008547008546),
        ((70, 8, 6, 33), 0.8810606060606061, 0.8803418803418803),
    ],
)
def test_weighted_f1_reproduces_published_scores(spark, counts, f1, accuracy):
    df = spark.createDataFrame(_expand(*counts), "label int, prediction int")
    row = binary_quality(df, "label", "prediction").first()
    assert row.weighted_f1 == pytest.approx(f1, abs=1e-12)
    assert row.accuracy == pytest.approx(accuracy, abs=1e-12)
    assert (row.true_neg, row.false_pos, row.false_neg, row.true_pos) == counts


def test_weighted_f1_edge_cases(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    row = binary_quality(df, "label", "prediction").first()
    assert row.weighted_f1 == pytest.approx(8 / 15)
    assert row.accuracy == pytest.approx(2 / 3)
    # A prediction of an empty third class is wrong for both real classes.
    third = spark.createDataFrame([(0, 2), (1, 1), (0, 0)], "label int, prediction int")
    row = binary_quality(third, "label", "prediction").first()
    assert row.accuracy == pytest.approx(2 / 3)
    assert row.weighted_f1 == pytest.approx((2 / 3) * (2 / 3) + (1 / 3) * 1.0)
    assert majority_weighted_f1(2, 1) == pytest.approx(8 / 15)


def test_profile_of_empty_single_and_text_columns(spark):
    schema = "x int, g string"
    empty = column_profile(spark.createDataFrame([], schema), ["x", "g"], ["g"]).collect()
    assert [(r.column_name, r.value_count, r.mean, r.stddev) for r in empty] == [("x", 0, None, None), ("g", 0, None, None)]
    one = column_profile(spark.createDataFrame([(5, "b")], schema), ["x"]).first()
    assert (one.value_count, one.mean, one.stddev, one.min_num, one.max_num) == (1, 5.0, None, 5.0, 5.0)
    text = spark.createDataFrame([(1, ""), (2, " Male"), (3, "Male"), (4, "Male "), (5, None)], schema)
    row = column_profile(text, ["g"], ["g"]).first()
    assert (row.value_count, row.min_text, row.max_text, row.mean) == (4, "", "Male ", None)


def test_dictionary_orders_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["z", "z", "z", "a", "a", "b", "b", None]], "g string")
    d = fit_dictionary(df, "g")
    assert d.labels == ("z", "a", "b")
    probe = spark.createDataFrame([("a",), ("q",), (None,), ("z",)], "g string")
    assert [r.c for r in probe.select(encode(F.col("g"), d).alias("c")).collect()] == [1.0, 3.0, 3.0, 0.0]


def test_label_index_ties_compare_as_text(spark):
    df = spark.createDataFrame([(2,), (10,), (None,)], "purchased int")
    got = {r.value: (r.code_by_frequency, r.code_by_value) for r in label_index(df, "purchased").collect()}
    assert got == {"10": (0.0, 1.0), "2": (1.0, 0.0)}


def test_commit_log_replays_and_snapshots(spark, tmp_path):
    from propensity.operators.keyed import COMMIT, CommitLog

    log = CommitLog(spark, str(tmp_path / "log"))
    schema = "k int, v int"
    log.append(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    log.append(spark.createDataFrame([(1, 11)], schema), 1)
    log.append(spark.createDataFrame([(1, 11)], schema), 1)

    def latest(rows):
        return latest_per_key(rows, ["k"], [COMMIT])

    assert sorted(tuple(r) for r in latest(log.read(with_commit=True)).drop(COMMIT).collect()) == [(1, 11), (2, 20)]
    assert log.compact(latest) == 1
    log.append(spark.createDataFrame([(2, 21), (3, 30)], schema), 2)
    got = sorted(tuple(r) for r in latest(log.read(with_commit=True)).drop(COMMIT).collect())
    assert got == [(1, 11), (2, 21), (3, 30)]
    assert log.read().count() == 4


@pytest.mark.parametrize("counts", [(72, 6, 11, 28), (70, 8, 6, 33), (5, 0, 7, 0)])
def test_weighted_f1_equals_mllib_evaluator(spark, counts):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(float(y), float(p)) for y, p in _expand(*counts)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = binary_quality(df, "label", "prediction").first()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours.weighted_f1 == pytest.approx(evaluator.setMetricName("f1").evaluate(df), abs=1e-12)
    assert ours.accuracy == pytest.approx(evaluator.setMetricName("accuracy").evaluate(df), abs=1e-12)


def test_hot_keys_get_salts_in_proportion_to_their_rows(spark):
    from propensity.operators.joins import hot_keys, salts_for

    rows = [(1, i) for i in range(500)] + [(k, k) for k in range(2, 200)]
    df = spark.createDataFrame(rows, "key int, v int")
    found = hot_keys(df, "key", min_share=0.1, sample_fraction=1.0)
    assert list(found) == [1] and found[1] == 500
    assert salts_for(500, rows_per_task=100) == 5
    assert salts_for(10, rows_per_task=100) == 2
    right = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "key int, tag string")
    joined = skew_safe_join(df, right, "key", keys=found, salt_by=["v"], rows_per_task=100)
    assert joined.count() == 1000 + 1
