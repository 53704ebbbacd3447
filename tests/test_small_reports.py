"""Reports over a few customers whose expected rows are written out. All input is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from test_resume import LEADS, REQUESTS, add

from propensity.plans import deployed, leads, reconciliation, requests

T0 = datetime(2025, 6, 1)
MODEL = "lr_2class_v2"
# Buys from 51 years on; each step of the gender code counts as two years.
WEIGHTS = {"intercept": -50.5, "age": 1.0, "estimated_salary": 0.0, "gender_code": 2.0}
CODES = {"gender": ("Female", "Male"), "purchased": ("0", "1")}


def request(rid, batch, user, gender, age):
    return (rid, batch, user, gender, age, 50000, "DLR001", "web", T0, T0)


def lead(user, gender, purchased, day=0, age=40):
    return (user, gender, age, 50000, purchased, "DLR001", "web", T0 + timedelta(days=day), None)


@pytest.fixture()
def data(spark, tmp_path):
    weights = [(MODEL, i, term, i * w) for i in (0, 1) for term, w in WEIGHTS.items()]
    codes = [(MODEL, name, value, float(i)) for name, values in CODES.items() for i, value in enumerate(values)]
    add(spark, tmp_path, "model_weights", weights, "model_id string, class_index int, term string, weight double")
    add(spark, tmp_path, "category_codes", codes, "model_id string, column_name string, value string, code double")
    return str(tmp_path)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_preview_starts_with_unnamed_and_earliest_leads(spark, data):
    add(spark, data, "leads", [lead(2, "Male", 1), lead(1, "Male", 1, day=3), lead(1, "Male", 0, day=1), lead(None, "Male", 0)], LEADS)
    found = leads.preview_leads(spark, data, n=3)
    assert "notes" not in found.columns
    assert [(r.user_id, r.captured_at) for r in found.collect()] == [
        (None, T0), (1, T0 + timedelta(days=1)), (1, T0 + timedelta(days=3))
    ]


def test_unmatched_and_conflicting_customers(spark, data):
    add(spark, data, "leads", [lead(1, "Male", 1), lead(1, "Male", 0), lead(2, "Female", 0)], LEADS)
    asked = [request(10, 0, 1, "Male", 60), request(11, 0, 1, "Male", 30), request(12, 0, None, "Male", 60)]
    asked += [request(13, 1, 99, "Male", 60), request(14, 1, 2, "Female", 30), request(15, 1, 2, "Female", None)]
    add(spark, data, "score_requests", asked, REQUESTS)
    unmatched = reconciliation.unmatched_requests(spark, data)
    assert rows(unmatched, "batch_id", "scored", "null_user", "unknown_user", "matched") == [(0, 3, 1, 0, 2), (1, 2, 0, 1, 1)]
    conflicts = reconciliation.conflicting_predictions(spark, data)
    assert rows(conflicts, "user_id", "rows", "distinct_predictions", "distinct_labels") == [(1, 4, 2, 2)]


def test_dictionary_refitted_on_each_batch(spark, data):
    # Both dictionaries rank values by how often they come, so the batch with more women turns the codes round.
    add(spark, data, "leads", [lead(u, "Male" if u % 3 else "Female", 0) for u in range(300)], LEADS)
    genders = [(0, "Female"), (0, "Female"), (0, "Male"), (1, "Male"), (1, "Male"), (1, "Diverse"), (1, None)]
    add(spark, data, "score_requests", [request(i, b, i, g, 40) for i, (b, g) in enumerate(genders)], REQUESTS)
    found = requests.refit_index_on_batch(spark, data)
    assert rows(found, "batch_id", "gender", "train_code", "batch_code", "changed") == [
        (0, "Female", 1.0, 0.0, True),
        (0, "Male", 0.0, 1.0, True),
        (1, "Diverse", 2.0, 1.0, True),
        (1, "Male", 0.0, 0.0, False),
    ]


def test_predictions_that_a_refitted_dictionary_would_change(spark, data):
    asked = [request(1, 0, 1, "Male", 50), request(2, 0, 2, "Male", 20), request(3, 0, 3, "Female", 60)]
    asked += [request(4, 1, 4, "Female", 50), request(5, 1, 5, None, 50)]
    add(spark, data, "score_requests", asked, REQUESTS)
    found = deployed.evaluate_dictionary_swap(spark, data)
    assert rows(found, "batch_id", "scored", "changed_code", "changed_prediction") == [(0, 3, 3, 1), (1, 2, 1, 0)]
