"""Keyed customer tables: merging in any order or twice gives one table."""

from __future__ import annotations

import datetime as dt

from propensity.operators.keyed import CommitLog
from propensity.plans.leads import LEAD_COLUMNS, latest_leads
from propensity.plans.outcomes import latest_outcomes, merge_labels

T0 = dt.datetime(2025, 6, 1)
SCHEMA = ("user_id long, gender string, age int, estimated_salary int, purchased int, dealer_code string, "
          "source string, captured_at timestamp, notes string")

# Made-up lead versions: a re-capture, a byte-identical repeat, a tie on captured_at and nulls.
BATCH_A = [
    (1, "Male", 30, 40000, 0, "DLR001", "web_form", T0, None),
    (1, "Male", 30, 40000, 0, "DLR001", "web_form", T0, None),
    (2, None, None, None, None, "DLR002", "event", T0, "note"),
    (3, "Female", 50, 90000, 1, "DLR003", "phone", T0, None),
]
BATCH_B = [
    (1, "Male", 31, 41000, 1, "DLR004", "showroom", T0 + dt.timedelta(days=3), None),
    (2, "F", 22, None, 0, "DLR002", "event", T0, "note"),
    (4, "Male", 44, 70000, None, "DLR001", "partner_feed", T0, None),
]


def table(spark, folder, batches):
    log = CommitLog(spark, str(folder))
    for commit, rows in batches:
        log.append(spark.createDataFrame(rows, SCHEMA).select(*LEAD_COLUMNS).distinct(), commit)
    return sorted(tuple(r) for r in latest_leads(log.read()).collect())


def test_merge_order_and_replays_do_not_matter(spark, tmp_path):
    one = table(spark, tmp_path / "one", [(0, BATCH_A + BATCH_B)])
    forward = table(spark, tmp_path / "fwd", [(0, BATCH_A), (1, BATCH_B)])
    backward = table(spark, tmp_path / "bwd", [(0, BATCH_B), (1, BATCH_A)])
    replayed = table(spark, tmp_path / "rep", [(0, BATCH_A), (1, BATCH_B), (1, BATCH_B), (2, BATCH_A)])
    assert one == forward == backward == replayed
    by_user = {r[0]: r for r in one}
    assert by_user[1][2:5] == (31, 41000, 1) and by_user[1][8] == 2
    # Tie on captured_at: the version with a known label wins (nulls lowest).
    assert by_user[2][1:5] == ("F", 22, None, 0) and by_user[2][8] == 2
    assert len(one) == 4


def test_labels_prefer_the_latest_outcome(spark):
    leads = spark.createDataFrame(BATCH_A + BATCH_B, SCHEMA)
    outcomes = spark.createDataFrame(
        [(10, 1, 0, None, "dealer_crm", T0 + dt.timedelta(days=9)), (11, 5, 1, 9.0, "survey", T0),
         (12, 3, None, None, "survey", T0 + dt.timedelta(days=9))],
        "outcome_id long, user_id long, purchased int, price_paid double, source string, recorded_at timestamp",
    )
    rows = {r.user_id: r for r in merge_labels(latest_leads(leads), latest_outcomes(outcomes)).collect()}
    assert (rows[1].label, rows[1].label_source, rows[1].label_changed) == (0, "outcome", True)
    assert (rows[3].label, rows[3].label_source, rows[3].label_changed) == (1, "lead", False)
    assert (rows[5].label, rows[5].label_source, rows[5].gender) == (1, "outcome", None)
    assert (rows[4].label, rows[4].label_source) == (None, "lead")
