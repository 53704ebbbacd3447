"""Call lists, forecasts and scored uploads on hand-made rows. All customers are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_resume import LEADS, LINES, OUTCOMES, REQUESTS, add
from test_small_reports import CODES, MODEL, WEIGHTS, lead

from propensity.operators.asof import asof_join
from propensity.operators.ranking import numbered, top_per_group
from propensity.plans import sales, uploads

T0 = datetime(2025, 6, 1)


@pytest.fixture()
def data(spark, tmp_path):
    """A folder with a model that expects customers of more than 50 years to buy."""
    weights = [(MODEL, i, term, i * w) for i in (0, 1) for term, w in WEIGHTS.items()]
    codes = [(MODEL, name, value, float(i)) for name, values in CODES.items() for i, value in enumerate(values)]
    add(spark, tmp_path, "model_weights", weights, "model_id string, class_index int, term string, weight double")
    add(spark, tmp_path, "category_codes", codes, "model_id string, column_name string, value string, code double")
    return str(tmp_path)


def request(rid, user, age=40, day=0, dealer="A", gender="Female"):
    at = T0 + timedelta(days=day)
    return (rid, 1, user, gender, age, 50000, dealer, "web", at, at)


def outcome(oid, user, purchased, day, price=None):
    return (oid, user, purchased, price, "survey", T0 + timedelta(days=day))


@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize("hot", [None, {1: 20_000_000}])
def test_asof_join_equals_brute_force(spark, forward, hot):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(12)]), i // 2) for i in range(60)]  # with repeats
    events = [(rng.choice([1, 1, 2, None]), rng.choice([None, *range(12)]), i, rng.random() < 0.5) for i in range(40)]
    found = asof_join(
        spark.createDataFrame(rows, "k int, at int, n int"),
        spark.createDataFrame(events, "k int, time int, id int, good boolean"),
        key="k",
        row_time="at",
        event_time="time",
        picks={"any": F.lit(True), "best": F.col("good")},
        ties=["id"],
        forward=forward,
        hot=hot,
    )
    expected = []
    for k, at, n in rows:
        near = [(t, i, g) for key, t, i, g in events if None not in (k, at, t) and key == k and (t > at if forward else t < at)]
        pick = min if forward else max
        expected.append((k, at, n, pick(near, default=None), pick((e for e in near if e[2]), default=None)))
    assert sorted(map(str, (tuple(tuple(v) if isinstance(v, tuple) else v for v in r) for r in found.collect()))) == sorted(
        map(str, expected)
    )


def test_top_per_group_splits_large_groups(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4900, "big").otherwise("small").alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
    found = top_per_group(rows, "g", [F.desc("v")], 3).collect()
    best = {g: sorted((i * 7919 % 5003 for i in ids), reverse=True)[:3] for g, ids in (("big", range(4900)), ("small", range(4900, 5000)))}
    assert {(r.g, r["rank"], r.v) for r in found} == {(g, i + 1, v) for g, vs in best.items() for i, v in enumerate(vs)}


def test_rows_are_numbered_over_many_ranges(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 3001).alias("v")).union(spark.range(5).select(F.lit(9999)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = numbered(rows, [F.desc("v")], "place").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.place for r in found) == list(range(3005))
    assert [r.v for r in sorted(found, key=lambda r: r.place)] == sorted((r.v for r in found), reverse=True)
    assert numbered(rows.limit(0), [F.desc("v")], "place").count() == 0


def test_call_list_leaves_out_known_buyers(spark, data):
    ages = {1: 60, 2: 70, 3: 45, 4: 45, 5: 30, 6: 80}
    requests = [request(i, i, age) for i, age in ages.items()] + [request(7, 5, 52, day=1, dealer="B"), request(7, 5, 52, 1, "B")]
    add(spark, data, "score_requests", [*requests, request(8, 10000000001, 90), request(9, None, 90), request(10, 9, None)], REQUESTS)
    add(spark, data, "leads", [lead(1, "Male", 1), lead(2, "Male", 1), lead(3, "Male", None)], LEADS)
    # Customer 2 turned out not to have bought, and customer 6 did buy.
    add(spark, data, "outcomes", [outcome(1, 2, 0, 5), outcome(2, 6, 1, 5, 1.0), outcome(3, 4, None, 5)], OUTCOMES)
    found = sales.prospects_to_call(spark, data, n=2)
    assert sorted((r.dealer_code, r["rank"], r.user_id) for r in found.collect()) == [("A", 1, 2), ("A", 2, 3), ("B", 1, 5)]


def test_forecast_counts_only_what_came_later(spark, data):
    requests = [request(1, 1, 90), request(2, 1, 10, day=9), request(3, 2, 90), request(4, 3, 90), request(5, 3, 90, day=40)]
    add(spark, data, "score_requests", requests * 2, REQUESTS)
    results = [outcome(1, 1, 1, 8, 5.0), outcome(2, 1, 0, 10), outcome(3, 2, 1, 3, None), outcome(5, 2, 1, 4, 7.0)]
    results += [outcome(7, 3, 1, 0, 9.0), outcome(9, 3, 1, 41, 2.0), outcome(8, 3, 1, 41, 3.0), outcome(6, 3, None, 1)]
    add(spark, data, "outcomes", results * 2, OUTCOMES)
    found = {str(r.month): tuple(r)[2:] for r in sales.sales_forecast_by_dealer(spark, data).collect()}
    # Customer 1's last request of June came after the purchase; customer 2 paid an unknown price first.
    assert found["2025-06-01"] == (3, 3, pytest.approx(2), 2, 3.0)
    assert found["2025-07-01"] == (1, 1, pytest.approx(1), 1, 3.0)


def test_every_uploaded_line_comes_back(spark, data):
    lines = ["User ID,Gender,Age,EstimatedSalary", "1,Female,60,50000", "2,Female,,50000", "", "3,Female,x,1", "1,Female,60,50000"]
    files = {"in/score-1.csv": lines, "in/score-2.csv": ["wrong", "1,Female,60,50000"], "in/leads-1.csv": lines}
    rows = [(name, i + 1, line, T0) for name, content in files.items() for i, line in enumerate(content)]
    add(spark, data, "csv_lines", rows, LINES)
    found = uploads.score_uploaded_files(spark, data)
    first = uploads.scored_file(found, "in/score-1.csv").collect()
    assert [(r.line_no, r.status, r.user_id, r.predicted) for r in first] == [
        (2, "scored", 1, 1), (3, "incomplete", 2, None), (5, "malformed", None, None), (6, "scored", 1, 1)
    ]
    assert first[0].prob_buy == pytest.approx(1, abs=1e-3)
    assert [tuple(r) for r in uploads.scored_file(found, "in/score-2.csv").collect()] == [(2, "malformed", None, None, None)]
    assert found.count() == 5
