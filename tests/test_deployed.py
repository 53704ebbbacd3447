"""Deployed models compiled to expressions, against goldens and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.models.deployed import (
    DeployedForest,
    DeployedLogistic,
    Node,
    forest_arrays,
    forest_columns,
    forest_votes,
    forest_walker,
    logistic_columns,
)
from propensity.operators.indexing import CategoryDictionary

# Three-class weights solved from published scores: intercept, age, salary, gender code.
GOLDEN_WEIGHTS = (
    (13.15303334774177, -0.09388191663570594, -1.4839093311754263e-05, -0.05671488484633674),
    (3.0046398477973004, 0.09428676020135039, 1.4431968564339475e-05, 0.05267674701281773),
    (-16.157673195539072, 0.0, 0.0, 0.0),
)
GENDER = CategoryDictionary(("Female", "Male"), (0, 0))


def test_logistic_softmax_reproduces_published_probabilities(spark):
    model = DeployedLogistic("golden", GOLDEN_WEIGHTS, GENDER, ("0", "1", "__unknown"))
    rows = [(33, 41000, 0.0, 0.06072723583813071, 0), (43, 129000, 1.0, 0.8615493290248886, 1),
            (32, 150000, 0.0, 0.5655366323539944, 1)]
    df = spark.createDataFrame(rows, "age int, estimated_salary int, gender_code double, expected double, label int")
    cols = logistic_columns(model, F.col("age"), F.col("estimated_salary"), F.col("gender_code"))
    for r in df.withColumns(cols).collect():
        assert r.prob_buy == pytest.approx(r.expected, abs=1e-12)
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-12)
        assert r.predicted == r.label


def random_tree(rng: random.Random, depth: int, shares: int = 3) -> dict[int, Node]:
    nodes: dict[int, Node] = {}
    counter = iter(range(10_000))

    def grow(level: int) -> int:
        node_id = next(counter)
        if level == depth or rng.random() < 0.2:
            raw = [rng.random() for _ in range(shares)]
            nodes[node_id] = Node(None, None, None, None, None, tuple(v / sum(raw) for v in raw))
            return node_id
        feature = rng.choice(["age", "estimated_salary", "gender_code"])
        left = grow(level + 1)
        right = grow(level + 1)
        if feature == "gender_code":
            nodes[node_id] = Node(feature, None, tuple(rng.sample(range(3), rng.randint(1, 2))), left, right, None)
        else:
            threshold = rng.uniform(18, 60) if feature == "age" else rng.uniform(15000, 150000)
            nodes[node_id] = Node(feature, threshold, None, left, right, None)
        return node_id

    grow(0)
    return nodes


def brute_force_votes(model: DeployedForest, age: float, salary: float, code: float) -> list[float]:
    total = [0.0] * len(model.class_values)
    values = {"age": age, "estimated_salary": salary, "gender_code": code}
    for tree in model.trees:
        node = tree[0]
        while node.feature is not None:
            v = values[node.feature]
            left = (v in node.left_codes) if node.left_codes is not None else v <= node.threshold
            node = tree[node.left if left else node.right]
        total = [a + b for a, b in zip(total, node.shares)]
    return total


def test_forest_walk_matches_brute_force_including_unseen_codes(spark):
    rng = random.Random(7)
    model = DeployedForest("random", tuple(random_tree(rng, 6) for _ in range(12)), GENDER, ("0", "1", "__unknown"))
    rows = [(rng.randint(-5, 90), rng.randint(0, 200000), float(rng.randint(0, 4))) for _ in range(400)]
    rows += [(40, 90500, 2.0), (18, 15000, 0.0)]
    df = spark.createDataFrame(rows, "age int, estimated_salary int, gender_code double")
    votes = forest_votes(model, F.col("age"), F.col("estimated_salary"), F.col("gender_code"))
    scored = df.withColumn("votes", votes).withColumns(forest_columns(F.col("votes"), model)).collect()
    for r in scored:
        expected = brute_force_votes(model, r.age, r.estimated_salary, r.gender_code)
        assert r.votes == pytest.approx(expected, abs=1e-12)
        assert sum(r.votes) == pytest.approx(len(model.trees))
        assert r.predicted_class == int(np.argmax(expected))
    walk = forest_walker(forest_arrays(model))
    x = np.array([[r.age, r.estimated_salary, r.gender_code] for r in scored], dtype=float)
    assert np.allclose(walk(x), [r.votes for r in scored])


def test_deployed_model_tables_score_every_usable_lead(spark, small_dir):
    from propensity.plans import deployed

    logistic = deployed.score_leads_saved_logistic(spark, small_dir).collect()
    forest = deployed.score_leads_saved_forest(spark, small_dir).collect()
    leads = spark.read.parquet(f"{small_dir}/leads.parquet")
    usable = leads.where("age IS NOT NULL AND estimated_salary IS NOT NULL").count()
    assert len(logistic) == len(forest) == usable
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in logistic)
    assert all(abs(sum(r.votes) - 20) < 1e-9 for r in forest)


def test_broken_forest_nodes_cast_no_vote(spark):
    # Made-up damaged tree: a missing child, a split without threshold, a leaf without shares.
    tree = {
        0: Node("age", 40.0, None, 1, 2, None),
        1: Node("estimated_salary", None, None, 3, 4, None),
        2: Node("age", 60.0, None, 5, None, None),
        4: Node(None, None, None, None, None, (0.25, 0.75, 0.0)),
        5: Node(None, None, None, None, None, None),
    }
    model = DeployedForest("damaged", (tree,), GENDER, ("0", "1", "__unknown"))
    rows = [(30, 1000, 0.0), (50, 1000, 0.0), (70, 1000, 0.0)]
    df = spark.createDataFrame(rows, "age int, estimated_salary int, gender_code double")
    got = [r.v for r in df.select(forest_votes(model, F.col("age"), F.col("estimated_salary"), F.col("gender_code")).alias("v")).collect()]
    assert got == [[0.25, 0.75, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
