"""Physical plans: pruned scans, few shuffles, no row-at-a-time Python."""

from __future__ import annotations

from propensity.plans import common, leads
from propensity.operators.reconcile import reconcile
from propensity.sources import tables, uploads


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_logistic_request_scoring_prunes_and_shuffles_once(spark, small_dir):
    df = common.saved_logistic_predictions(spark, small_dir).select(*common.SAVED_PREDICTION_COLUMNS)
    plan = physical(df)
    text = formatted(df)
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan
    for unused in ("dealer_code", "channel", "requested_at"):
        assert unused not in text.split("ReadSchema:")[1].split("\n")[0]


def test_forest_scoring_uses_arrow_batches_only(spark, small_dir):
    plan = physical(common.saved_forest_predictions(spark, small_dir))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_reconcile_makes_both_sides_distinct_before_the_join(spark, small_dir):
    predictions = common.saved_logistic_predictions(spark, small_dir)
    df = reconcile(tables.leads(spark, small_dir), predictions)
    plan = physical(df)
    join = plan.find("Join")
    assert join >= 0
    below = plan[join:]
    assert below.count("HashAggregate") >= 4


def test_upload_parsing_stays_in_the_jvm(spark, small_dir):
    plan = physical(uploads.classify_lines(tables.csv_lines(spark, small_dir)))
    assert "EvalPython" not in plan


def test_profile_is_one_pass(spark, small_dir):
    plan = physical(leads.profile_leads(spark, small_dir))
    assert plan.count("Exchange") == 1
