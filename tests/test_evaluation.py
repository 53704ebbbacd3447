"""The threshold curve equals counting each cut-off by brute force."""

from __future__ import annotations

import random

import pytest

from propensity.plans.evaluation import THRESHOLDS, threshold_curve


def test_curve_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(3000)]
    # Odd rows: scores exactly on cut-offs, at 0 and 1, an unknown label and a missing score.
    rows += [(1, 0.5), (0, 0.5), (1, 0.05), (0, 0.95), (1, 1.0), (0, 0.0), (None, 0.7), (1, None)]
    df = spark.createDataFrame(rows, "purchased int, prob_buy double")
    got = {r.threshold: r for r in threshold_curve(df).collect()}
    assert sorted(got) == THRESHOLDS
    labelled = [(y, s) for y, s in rows if y is not None and s is not None]
    buyers = sum(y for y, _ in labelled)
    for t in THRESHOLDS:
        tp = sum(1 for y, s in labelled if y == 1 and s > t)
        fp = sum(1 for y, s in labelled if y == 0 and s > t)
        r = got[t]
        assert (r.true_pos, r.false_pos, r.false_neg) == (tp, fp, buyers - tp)
        assert r.precision == pytest.approx(tp / (tp + fp))
        assert r.recall == pytest.approx(tp / buyers)


def test_sweep_on_leads(spark, small_dir):
    from propensity.plans.evaluation import threshold_sweep_logistic

    rows = sorted(threshold_sweep_logistic(spark, small_dir).collect(), key=lambda r: r.threshold)
    assert len(rows) == len(THRESHOLDS)
    assert all(a.predicted_buyers >= b.predicted_buyers for a, b in zip(rows, rows[1:]))
    assert len({r.true_pos + r.false_neg for r in rows}) == 1


def test_calibration_matches_brute_force(spark):
    from propensity.plans.evaluation import calibration_table

    rng = random.Random(9)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(2000)] + [(1, 1.0), (0, 0.0), (None, 0.3), (1, None)]
    df = spark.createDataFrame(rows, "purchased int, prob_buy double")
    got = {r.band: r for r in calibration_table(df).collect()}
    labelled = [(y, s) for y, s in rows if y is not None and s is not None]
    for band in range(10):
        members = [(y, s) for y, s in labelled if min(int(s * 10), 9) == band]
        r = got[band]
        assert r.rows == len(members)
        assert r.mean_prob_buy == pytest.approx(sum(s for _, s in members) / len(members))
        assert r.buyer_rate == pytest.approx(sum(y for y, _ in members) / len(members))
        assert (r.prob_from, r.prob_to) == pytest.approx((band / 10, (band + 1) / 10))
