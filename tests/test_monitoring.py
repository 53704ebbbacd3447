"""The drift index equals a direct computation in pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.functions.timeparts import utc_date
from propensity.models.features import training_side, usable_leads
from propensity.operators.requests import SCORING_COLUMNS, chosen_requests, scorable
from propensity.plans.leads import training_dictionary
from propensity.plans.monitoring import FLOOR, decile_edges, lead_drift_by_dealer


def psi(p: dict, q: dict) -> float:
    keys = set(p) | set(q)
    total = 0.0
    for k in keys:
        a, b = max(p.get(k, 0.0), FLOOR), max(q.get(k, 0.0), FLOOR)
        total += (a - b) * math.log(a / b)
    return total


def shares(values) -> dict:
    values = list(values)
    return {v: values.count(v) / len(values) for v in set(values)}


def test_psi_matches_direct_computation(spark, small_dir):
    leads = spark.read.parquet(f"{small_dir}/leads.parquet")
    train = training_side(usable_leads(leads))
    age_edges, salary_edges = decile_edges(train)
    dictionary = training_dictionary(leads)

    def bucket(v, edges):
        return int(sum(v > e for e in edges))

    tp = train.select("age", "estimated_salary", "gender").toPandas()
    reference = {
        "age": shares(bucket(v, age_edges) for v in tp["age"]),
        "salary": shares(bucket(v, salary_edges) for v in tp["estimated_salary"]),
        "gender": shares(int(dictionary.code_of(g if isinstance(g, str) else None)) for g in tp["gender"]),
    }
    requests = scorable(chosen_requests(spark.read.parquet(f"{small_dir}/score_requests.parquet"),
                                        SCORING_COLUMNS + ["dealer_code", "requested_at"]))
    rp = requests.withColumn("month", F.trunc(utc_date(F.col("requested_at")), "month")).toPandas()
    got = {(r.dealer_code, r.month): r for r in lead_drift_by_dealer(spark, small_dir).collect()}
    assert len(got) == rp.groupby(["dealer_code", "month"]).ngroups
    for (dealer, month), g in rp.groupby(["dealer_code", "month"]):
        r = got[(dealer, month)]
        assert r.requests == len(g)
        assert r.psi_age == pytest.approx(psi(shares(bucket(v, age_edges) for v in g["age"]), reference["age"]))
        assert r.psi_salary == pytest.approx(
            psi(shares(bucket(v, salary_edges) for v in g["estimated_salary"]), reference["salary"]))
        codes = (int(dictionary.code_of(x if isinstance(x, str) else None)) for x in g["gender"])
        assert r.psi_gender == pytest.approx(psi(shares(codes), reference["gender"]))
    assert np.isfinite([r.psi_age for r in got.values()]).all()
