"""Train the purchase classifiers with MLlib and read back what they learned.

A model is an MLlib ``PipelineModel``: the gender dictionary (a
``StringIndexerModel`` built from the dictionary learned on training rows, with
an extra code for null and unseen values), the feature assembler and the
classifier. Scoring and saving therefore always reuse the training dictionary.
Training runs on the executors: logistic regression aggregates gradients with
``treeAggregate`` and the forest grows trees from shuffled split statistics;
only coefficients and trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.models.features import FEATURE_COLUMNS, LABEL
from propensity.operators.indexing import CategoryDictionary

# Hyperparameters of the project's two classifiers.
LOGISTIC_REG_PARAM = 0.02
LOGISTIC_ELASTIC_NET = 0.8
FOREST_TREES = 20
FOREST_MAX_DEPTH = 10
FOREST_IMPURITY = "gini"
FOREST_SUBSET = "sqrt"
FOREST_SEED = 5043

TERMS = ["intercept", "age", "estimated_salary", "gender_code"]


@dataclass(frozen=True)
class LogisticSettings:
    reg_param: float = LOGISTIC_REG_PARAM
    elastic_net: float = LOGISTIC_ELASTIC_NET
    max_iter: int = 1000
    tol: float = 1e-10


def gender_stage(dictionary: CategoryDictionary) -> StringIndexerModel:
    return StringIndexerModel.from_labels(
        list(dictionary.labels), inputCol="gender", outputCol="gender_code", handleInvalid="keep"
    )


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="error")


def fit_logistic(
    train: DataFrame,
    dictionary: CategoryDictionary,
    settings: LogisticSettings = LogisticSettings(),
    family: str = "binomial",
    label_col: str = LABEL,
    rows: str | None = None,
) -> PipelineModel:
    """Elastic-net logistic regression on standardized features, intercept free.

    ``rows`` names a column that says how many equal rows each row stands for.
    """
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        maxIter=settings.max_iter,
        tol=settings.tol,
        family=family,
        standardization=True,
        fitIntercept=True,
    )
    if rows:
        lr = lr.setWeightCol(rows)
    return Pipeline(stages=[gender_stage(dictionary), assembler(), lr]).fit(train)


def fit_forest(
    train: DataFrame, dictionary: CategoryDictionary, label_col: str = LABEL, max_depth: int = FOREST_MAX_DEPTH
) -> PipelineModel:
    """20-tree Gini forest, bootstrap rows, gender split as a category.

    Node ids are cached per row and checkpointed every 10 levels (when the
    session has a checkpoint folder), and each pass over the data grows more
    nodes at once, which cuts the number of passes for deep trees.
    """
    categories = dictionary.size + 1
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label_col,
        numTrees=FOREST_TREES,
        maxDepth=max_depth,
        impurity=FOREST_IMPURITY,
        featureSubsetStrategy=FOREST_SUBSET,
        bootstrap=True,
        seed=FOREST_SEED,
        maxBins=max(32, categories),
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    return Pipeline(stages=[gender_stage(dictionary), assembler(), rf]).fit(train)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def draws(counts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For every tree of a forest, how often its bootstrap draws one of so many equal rows."""
    rng = np.random.default_rng([FOREST_SEED, TaskContext.get().partitionId()])
    for rows in counts:
        drawn = rng.poisson(rows.to_numpy()[:, None], (len(rows), FOREST_TREES))
        yield pd.Series(list(drawn.astype(float)))


def fit_trees(train: DataFrame, dictionary: CategoryDictionary, max_depth: int = FOREST_MAX_DEPTH) -> PipelineModel:
    """The trees of a forest as ``fit_forest`` grows it, from rows that each stand for many equal ones.

    Column ``drawn`` holds the ``draws`` of each row. MLlib's forest would draw all equal rows together or not at
    all, so every tree is a stage of its own, weighted by its draws. ``score_trees`` lets them vote.
    """
    prepared = PipelineModel([gender_stage(dictionary), assembler()])
    rows = prepared.transform(train).select("features", LABEL, "drawn")
    trees = [
        RandomForestClassifier(
            featuresCol="features",
            labelCol=LABEL,
            weightCol="weight",
            probabilityCol=f"tree_{tree}",
            rawPredictionCol="",
            predictionCol="",
            numTrees=1,
            maxDepth=max_depth,
            impurity=FOREST_IMPURITY,
            featureSubsetStrategy=FOREST_SUBSET,
            bootstrap=False,
            seed=FOREST_SEED + tree,
            maxBins=max(32, dictionary.size + 1),
        ).fit(rows.withColumn("weight", F.col("drawn")[tree]))
        for tree in range(FOREST_TREES)
    ]
    return PipelineModel([*prepared.stages, *trees])


def score_trees(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus prob_buy and predicted, as ``score`` adds them, by the trees of ``fit_trees``."""
    shares = [vector_to_array(F.col(f"tree_{tree}"))[1] for tree in range(FOREST_TREES)]
    scored = model.transform(df).withColumn("prob_buy", sum(shares[1:], shares[0]) / FOREST_TREES)
    return scored.select(*df.columns, "prob_buy", (F.col("prob_buy") > 0.5).cast("int").alias("predicted"))


def classifier(model: PipelineModel):
    return model.stages[-1]


def logistic_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Coefficients as rows (class_index, term, weight), in original units.

    A binomial model is reported as its single row of log-odds weights, with
    class_index 1.
    """
    lr = classifier(model)
    rows = []
    if lr.numClasses == 2 and lr.getFamily() != "multinomial":
        weights = [float(lr.intercept)] + [float(w) for w in lr.coefficients]
        rows = [(1, t, w) for t, w in zip(TERMS, weights)]
    else:
        matrix = lr.coefficientMatrix.toArray()
        intercepts = lr.interceptVector.toArray()
        for c in range(matrix.shape[0]):
            weights = [float(intercepts[c])] + [float(w) for w in matrix[c]]
            rows += [(c, t, w) for t, w in zip(TERMS, weights)]
    schema = T.StructType(
        [
            T.StructField("class_index", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("weight", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def forest_shape(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Per tree: nodes, leaves and depth (a lone root has depth 0)."""
    rf = classifier(model)
    rows = [(i, int(t.numNodes), (int(t.numNodes) + 1) // 2, int(t.depth)) for i, t in enumerate(rf.trees)]
    schema = T.StructType(
        [
            T.StructField("tree_id", T.IntegerType()),
            T.StructField("nodes", T.IntegerType()),
            T.StructField("leaves", T.IntegerType()),
            T.StructField("depth", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def forest_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Per feature: the forest's mean decrease in Gini impurity, normalised to sum 1."""
    importances = classifier(model).featureImportances.toArray()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURE_COLUMNS, importances)], schema)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus prob_buy (probability of class 1) and predicted (0 or 1).

    Rows must have both numeric features; gender may be anything.
    """
    scored = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return scored.withColumn("prob_buy", probs[1]).withColumn("predicted", F.col("prediction").cast("int"))
