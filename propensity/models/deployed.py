"""Deployed models stored as tables, compiled into Spark column expressions.

A deployed logistic model is a few weights per class (``model_weights``) and a
dictionary per coded column (``category_codes``); a deployed forest is one row
per tree node (``forest_nodes``). These are model parameters, not data: they
are read once on the driver, checked against a size bound, and turned into
plain Catalyst expressions: arithmetic and a softmax for logistic models, a
literal map for a dictionary. Scoring a logistic model is then a projection
inside whole-stage code generation on every executor, with no join, no
shuffle and no Python. A forest is walked by a vectorised Pandas UDF over
node arrays (one numpy step per tree level per Arrow batch), because a
compiled ``CASE WHEN`` per node outgrows the JVM's method size limit and
interpreted higher-order functions measured ten times slower.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.operators.indexing import CategoryDictionary, dictionary_from_codes, encode

UNKNOWN_CLASS = "__unknown"
TERMS = ("intercept", "age", "estimated_salary", "gender_code")
FOREST_FEATURES = ("age", "estimated_salary", "gender_code")


@dataclass(frozen=True)
class DeployedLogistic:
    model_id: str
    weights: tuple[tuple[float, ...], ...]  # per class: intercept, age, salary, gender
    gender: CategoryDictionary
    class_values: tuple[str, ...]  # purchased value of each class index


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left_codes: tuple[int, ...] | None
    left: int | None
    right: int | None
    shares: tuple[float, ...] | None


@dataclass(frozen=True)
class DeployedForest:
    model_id: str
    trees: tuple[dict[int, Node], ...]
    gender: CategoryDictionary
    class_values: tuple[str, ...]


def _model_rows(df: DataFrame, what: str) -> list:
    """All rows of one model, which every executor has to hold anyway."""
    rows = df.collect()
    if not rows:
        raise ValueError(f"{what} is empty")
    return rows


def _dictionaries(codes: DataFrame, model_id: str) -> tuple[CategoryDictionary, tuple[str, ...]]:
    rows = _model_rows(
        codes.where(F.col("model_id") == model_id).select("column_name", "value", "code").distinct(),
        f"category codes of {model_id}",
    )
    gender = dictionary_from_codes([(r["value"], r["code"]) for r in rows if r["column_name"] == "gender"])
    classes = dictionary_from_codes([(r["value"], r["code"]) for r in rows if r["column_name"] == "purchased"])
    return gender, classes.labels


def load_logistic(weights: DataFrame, codes: DataFrame, model_id: str) -> DeployedLogistic:
    rows = _model_rows(
        weights.where(F.col("model_id") == model_id).select("class_index", "term", "weight").distinct(),
        f"weights of {model_id}",
    )
    by_class: dict[int, dict[str, float]] = {}
    for r in rows:
        by_class.setdefault(int(r["class_index"]), {})[r["term"]] = float(r["weight"])
    if sorted(by_class) != list(range(len(by_class))):
        raise ValueError(f"class indexes of {model_id} must be 0..n-1")
    table = tuple(tuple(by_class[c].get(t, 0.0) for t in TERMS) for c in range(len(by_class)))
    gender, class_values = _dictionaries(codes, model_id)
    return DeployedLogistic(model_id, table, gender, class_values)


def load_forest(nodes: DataFrame, codes: DataFrame, model_id: str) -> DeployedForest:
    rows = _model_rows(nodes.where(F.col("model_id") == model_id), f"nodes of {model_id}")
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
            r["feature"],
            r["threshold"],
            tuple(r["left_codes"]) if r["left_codes"] is not None else None,
            r["left_child"],
            r["right_child"],
            tuple(r["class_shares"]) if r["class_shares"] is not None else None,
        )
    gender, class_values = _dictionaries(codes, model_id)
    return DeployedForest(model_id, tuple(trees[t] for t in sorted(trees)), gender, class_values)


def _argmax(values: Column) -> Column:
    """0-based index of the largest element; ties go to the lower index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _class_value(class_index: Column, class_values: tuple[str, ...]) -> Column:
    """The purchased value (as int) named by a class index; null for unknown."""
    out = F.lit(None).cast("int")
    for i, v in enumerate(class_values):
        if v != UNKNOWN_CLASS:
            out = F.when(class_index == i, F.lit(int(v))).otherwise(out)
    return out


def class_index_of(value: Column, class_values: tuple[str, ...]) -> Column:
    """The model's class index of a label value (as int); null when unlisted."""
    out = F.lit(None).cast("int")
    for i, v in enumerate(class_values):
        out = F.when(value.cast("string") == F.lit(v), F.lit(i)).otherwise(out)
    return out


def _buy_index(class_values: tuple[str, ...]) -> int:
    return class_values.index("1")


def gender_code(model: DeployedLogistic | DeployedForest, gender: Column) -> Column:
    return encode(gender, model.gender)


def logistic_columns(model: DeployedLogistic, age: Column, salary: Column, code: Column) -> dict[str, Column]:
    """probability (softmax of the class margins), prob_buy, predicted_class, predicted."""
    x_age, x_sal = age.cast("double"), salary.cast("double")
    margins = [F.lit(b) + F.lit(wa) * x_age + F.lit(ws) * x_sal + F.lit(wg) * code for b, wa, ws, wg in model.weights]
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    probability = F.array(*[e / total for e in exps])
    predicted_class = _argmax(probability)
    return {
        "probability": probability,
        "prob_buy": probability[_buy_index(model.class_values)],
        "predicted_class": predicted_class,
        "predicted": _class_value(predicted_class, model.class_values),
    }


def _tree_arrays(tree: dict[int, Node]) -> tuple[list, int]:
    """The tree as parallel arrays indexed by node position, and its depth.

    Position 0 is the root and position 1 an empty leaf that stands for any
    node the table lacks (a missing root or child). A leaf without class
    shares, or a walk that ends on the empty leaf, casts no vote. A numeric
    split without a threshold sends every row right, as a SQL ``CASE`` would.
    """
    positions: dict[int, int] = {}
    order: list[int | None] = []
    depth = 0
    frontier = [(0, 0)]
    while frontier:
        node_id, level = frontier.pop()
        if node_id in positions:
            continue
        positions[node_id] = len(order)
        order.append(node_id)
        if len(order) == 1:
            order.append(None)
        depth = max(depth, level)
        node = tree.get(node_id)
        if node is not None and node.feature is not None:
            for child in (node.right, node.left):
                if child is not None and child in tree:
                    frontier.append((child, level + 1))
    if 0 not in tree:
        order = [None, None]
    features, thresholds, codes, lefts, rights, shares = [], [], [], [], [], []
    width = max([len(n.shares) for n in tree.values() if n.shares is not None] + [1])
    for node_id in order:
        node = tree.get(node_id) if node_id is not None else None
        inner = node is not None and node.feature is not None
        features.append(FOREST_FEATURES.index(node.feature) if inner else -1)
        thresholds.append(float(node.threshold) if inner and node.threshold is not None else float("nan"))
        codes.append([float(c) for c in node.left_codes if c is not None] if inner and node.left_codes else [])
        lefts.append(positions.get(node.left, 1) if inner else 0)
        rights.append(positions.get(node.right, 1) if inner else 0)
        leaf_shares = list(node.shares) if node is not None and not inner and node.shares is not None else []
        shares.append([float(v) if v is not None else 0.0 for v in leaf_shares] + [0.0] * (width - len(leaf_shares)))
    return [features, thresholds, codes, lefts, rights, shares], depth


@dataclass(frozen=True)
class ForestArrays:
    """All trees as padded node arrays, one row per tree.

    Position 0 is each tree's root and position 1 its empty leaf (no vote).
    """

    feature: np.ndarray  # (trees, nodes) int: feature index, -1 at leaves
    threshold: np.ndarray  # (trees, nodes) float
    categorical: np.ndarray  # (trees, nodes) bool: split on category membership
    left_mask: np.ndarray  # (trees, nodes, categories) bool: category goes left
    left: np.ndarray  # (trees, nodes) int
    right: np.ndarray  # (trees, nodes) int
    shares: np.ndarray  # (trees, nodes, classes) float, zero at inner nodes
    depth: int


def forest_arrays(model: DeployedForest) -> ForestArrays:
    built = [_tree_arrays(tree) for tree in model.trees]
    n_nodes = max(len(b[0][0]) for b in built)
    n_trees = len(built)
    width = len(model.class_values)
    n_cats = 1 + max([int(c) for b in built for codes in b[0][2] for c in codes if c >= 0] + [model.gender.size])
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, n_nodes))
    categorical = np.zeros((n_trees, n_nodes), dtype=bool)
    left_mask = np.zeros((n_trees, n_nodes, n_cats), dtype=bool)
    left = np.zeros((n_trees, n_nodes), dtype=np.int64)
    right = np.zeros((n_trees, n_nodes), dtype=np.int64)
    shares = np.zeros((n_trees, n_nodes, width))
    for t, ((feats, thrs, codes, lefts, rights, leaf_shares), _) in enumerate(built):
        m = len(feats)
        feature[t, :m] = feats
        threshold[t, :m] = thrs
        left[t, :m] = lefts
        right[t, :m] = rights
        block = np.asarray(leaf_shares, dtype=float)
        cols = min(width, block.shape[1])
        shares[t, :m, :cols] = block[:, :cols]
        for i, cs in enumerate(codes):
            if cs:
                categorical[t, i] = True
                left_mask[t, i, [int(c) for c in cs if 0 <= c < n_cats]] = True
    depth = max(b[1] for b in built)
    return ForestArrays(feature, threshold, categorical, left_mask, left, right, shares, depth)


def forest_walker(arrays: ForestArrays):
    """A function from feature rows (n, 3) to summed leaf shares (n, classes).

    Built as a closure over plain numpy arrays so that it pickles by value and
    runs on executors that do not have this package installed.
    """
    feature, threshold, categorical = arrays.feature, arrays.threshold, arrays.categorical
    left_mask, left, right, shares, depth = arrays.left_mask, arrays.left, arrays.right, arrays.shares, arrays.depth

    def walk(x: np.ndarray) -> np.ndarray:
        n = x.shape[0]
        rows = np.arange(n)
        votes = np.zeros((n, shares.shape[2]))
        n_cats = left_mask.shape[2]
        for t in range(feature.shape[0]):
            pos = np.zeros(n, dtype=np.int64)
            for _ in range(depth):
                f = feature[t, pos]
                value = x[rows, np.maximum(f, 0)]
                code = np.nan_to_num(value, nan=-1.0).astype(np.int64)
                in_range = (code >= 0) & (code < n_cats) & (code == value)
                member = in_range & left_mask[t, pos, np.clip(code, 0, n_cats - 1)]
                goes_left = np.where(categorical[t, pos], member, value <= threshold[t, pos])
                step = np.where(goes_left, left[t, pos], right[t, pos])
                pos = np.where(f >= 0, step, pos)
            votes += shares[t, pos]
        return votes

    return walk


def forest_votes(model: DeployedForest, age: Column, salary: Column, code: Column) -> Column:
    """Per class, the sum over trees of the reached leaf's class shares.

    A vectorised Pandas UDF: each Arrow batch walks all trees level by level
    with numpy indexing. The node arrays travel with the task closure; their
    size is bounded by ``MAX_MODEL_ROWS``.
    """
    walk = forest_walker(forest_arrays(model))

    def votes(a: pd.Series, s: pd.Series, g: pd.Series) -> pd.Series:
        x = np.column_stack([a.to_numpy(float), s.to_numpy(float), g.to_numpy(float)])
        return pd.Series(list(walk(x)))

    udf = F.pandas_udf(votes, T.ArrayType(T.DoubleType()))
    return udf(age.cast("double"), salary.cast("double"), code.cast("double"))


def forest_columns(votes: Column, model: DeployedForest) -> dict[str, Column]:
    total = F.aggregate(votes, F.lit(0.0), lambda acc, x: acc + x)
    predicted_class = _argmax(votes)
    return {
        "prob_buy": votes[_buy_index(model.class_values)] / total,
        "predicted_class": predicted_class,
        "predicted": _class_value(predicted_class, model.class_values),
    }
