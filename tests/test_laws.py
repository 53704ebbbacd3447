"""Laws of the jobs whose results are approximate or model-dependent."""

from __future__ import annotations

import math

import duckdb
import pytest

from propensity.operators.metrics import majority_weighted_f1
from propensity.plans import leads, requests, training


def exact(sql: str, data_dir: str):
    con = duckdb.connect()
    for name in ("leads", "score_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_quantiles_are_values_within_the_rank_bound(spark, medium_dir):
    for r in leads.approx_quantiles_leads(spark, medium_dir).collect():
        col = r.column_name
        (n, below, at_or_below), = exact(
            f"SELECT count({col}), count(*) FILTER (WHERE {col} < {r.value}), "
            f"count(*) FILTER (WHERE {col} <= {r.value}) FROM leads", medium_dir)
        assert r.n == n
        target = math.ceil(r.p * n)
        # Some position among the values equal to the answer lies within 0.01 n of the target rank.
        assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_distinct_users_within_five_percent(spark, medium_dir):
    truth = dict((d, (rows, users)) for d, rows, users in exact(
        "SELECT dealer_code, count(*), count(DISTINCT user_id) FROM score_requests GROUP BY dealer_code", medium_dir))
    got = requests.approx_distinct_users_per_dealer(spark, medium_dir).collect()
    assert len(got) == len(truth)
    for r in got:
        rows, users = truth[r.dealer_code]
        assert r.requests == rows
        assert abs(r.distinct_users - users) <= 0.05 * users


def test_model_comparison_is_consistent(spark, small_dir):
    rows = {r.model: r for r in training.compare_models_holdout(spark, small_dir).collect()}
    assert set(rows) == {"logistic", "forest"}
    for r in rows.values():
        assert r.holdout_rows == r.true_neg + r.false_pos + r.false_neg + r.true_pos
        buyers = r.false_neg + r.true_pos
        assert r.weighted_f1 > majority_weighted_f1(r.holdout_rows - buyers, buyers)
    assert rows["logistic"].holdout_rows == rows["forest"].holdout_rows
    assert rows["logistic"].false_neg + rows["logistic"].true_pos == rows["forest"].false_neg + rows["forest"].true_pos


def test_reloaded_model_scores_identically(spark, small_dir):
    rows = training.save_and_reload_model(spark, small_dir).collect()
    assert rows
    assert all(r.predicted_before == r.predicted_after and abs(r.prob_before - r.prob_after) <= 1e-12 for r in rows)


def test_random_split_share_is_within_tolerance(spark, medium_dir):
    sides = {r.side: r.rows for r in leads.split_random_seeded(spark, medium_dir).collect()}
    total = sides["train"] + sides["holdout"]
    (n,), = exact("SELECT count(*) FROM leads", medium_dir)
    assert total == n
    assert sides["train"] / total == pytest.approx(0.7, abs=3 / math.sqrt(total) + 0.002)


def test_forest_trees_obey_their_laws(spark, small_dir):
    shape = training.fit_random_forest(spark, small_dir).collect()
    assert sorted(r.tree_id for r in shape) == list(range(20))
    assert all(r.depth <= 10 and r.nodes == 2 * r.leaves - 1 for r in shape)


def test_forest_importances_are_a_distribution(spark, small_dir):
    rows = training.forest_feature_importance(spark, small_dir).collect()
    assert [r.feature for r in rows] == ["age", "estimated_salary", "gender_code"]
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
