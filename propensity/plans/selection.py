"""Which purchase model to use: tests on later months, tuned settings, and updated labels.

Leads with equal features and outcome are counted once and weighted, so that the many
fits of these jobs read a table that grows with the variety of customers, not with their
number. A forest draws rows at random; how often each tree draws some of the equal rows is
drawn once for all of them. The forest that is kept is grown from the single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.splitting import split_bucket
from propensity.functions.timeparts import utc_date
from propensity.models import training as ml
from propensity.models.features import has_features, holdout_side, training_side, usable_leads, with_label
from propensity.operators.indexing import fit_dictionary
from propensity.operators.metrics import binary_quality
from propensity.plans.leads import latest_leads
from propensity.plans.outcomes import latest_outcomes, merge_labels
from propensity.plans.training import TrainedModel, keep_model
from propensity.sources import tables
from propensity.storage import checkpoint

FOLDS = 5
#: Models that are fitted at the same time.
AT_ONCE = 8


class Setting(NamedTuple):
    """A classifier with what is tuned of it."""

    model: str
    reg_param: float | None = None
    elastic_net: float | None = None
    max_depth: int | None = None


SETTINGS = [Setting("logistic", reg, mix) for reg in (0.002, 0.02, 0.2) for mix in (0.0, 0.8)]
SETTINGS += [Setting("forest", max_depth=depth) for depth in (5, 10)]


def _counted(leads: DataFrame, *groups: str) -> DataFrame:
    """How often each combination of features and outcome occurs per group, written in the shared folder."""
    same = leads.groupBy(*groups, "gender", "age", "estimated_salary", "purchased")
    return checkpoint(with_label(same.agg(F.count(F.lit(1)).alias("rows"))))


def _fit_counted(train: DataFrame, settings: ml.LogisticSettings = ml.LogisticSettings()) -> PipelineModel:
    return ml.fit_logistic(train, fit_dictionary(train, "gender", "rows"), settings, rows="rows")


def _all_of(work: Callable[..., DataFrame], items: Iterable) -> DataFrame:
    """The results for all items together; several are worked on at once, as each is too small to fill a cluster."""
    with ThreadPool(AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.starmap(work, items, chunksize=1))


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a logistic model trained on all earlier months predicts each month's leads."""
    leads = usable_leads(tables.leads(spark, data_dir))
    rows = _counted(leads.withColumn("month", F.trunc(utc_date(F.col("captured_at")), "month")), "month")
    buyers = F.sum(F.col("rows") * (F.col("purchased") == 1).cast("int")).cast("long")
    months = rows.groupBy("month").agg(F.sum("rows").alias("test_rows"), buyers.alias("test_buyers"))
    known, testable = [], []
    earlier_rows = earlier_buyers = 0
    for month in months.orderBy("month").collect():  # one row per calendar month
        known.append((month.month, earlier_rows, month.test_rows, month.test_buyers))
        if 0 < earlier_buyers < earlier_rows:
            testable.append((month.month,))
        earlier_rows, earlier_buyers = earlier_rows + month.test_rows, earlier_buyers + month.test_buyers

    def predicted(month) -> DataFrame:
        model = _fit_counted(rows.where(F.col("month") < F.lit(month)))
        return ml.score(model, rows.where(F.col("month") == F.lit(month))).select("month", "purchased", "predicted", "rows")

    report = spark.createDataFrame(known, "month date, train_rows long, test_rows long, test_buyers long")
    if not testable:
        return report.withColumns({name: F.lit(None).cast("double") for name in ("accuracy", "weighted_f1")})
    quality = binary_quality(_all_of(predicted, testable), "purchased", "predicted", ["month"], "rows")
    return report.join(quality.select("month", "accuracy", "weighted_f1"), "month", "left")


def tune_models(spark: SparkSession, data_dir: str, settings: list[Setting] = SETTINGS) -> DataFrame:
    """Cross-validated quality of every setting; the best one is fitted again on all training rows and saved.

    Customers are dealt into folds by their hash, so all rows of one are predicted by models that never saw them.
    """
    leads = tables.leads(spark, data_dir)
    fold = split_bucket(F.col("user_id")) % FOLDS
    train = training_side(usable_leads(leads)).select("user_id", "gender", "age", "estimated_salary", "purchased")
    train = checkpoint(with_label(train).withColumn("fold", fold))
    counted = checkpoint(_counted(train, "fold").withColumn("drawn", ml.draws("rows")))

    def fit_logistic(setting: Setting, rows: DataFrame) -> PipelineModel:
        return _fit_counted(rows, ml.LogisticSettings(setting.reg_param, setting.elastic_net, tol=1e-8))

    def predicted(place: int, left_out: int) -> DataFrame:
        setting, others = settings[place], counted.where(F.col("fold") != left_out)
        rows = counted.where(F.col("fold") == left_out)
        if setting.model == "forest":
            trees = ml.fit_trees(others, fit_dictionary(others, "gender", "rows"), setting.max_depth)
            scored = ml.score_trees(trees, rows)
        else:
            scored = ml.score(fit_logistic(setting, others), rows)
        return scored.select(F.lit(place).alias("place"), "purchased", "predicted", "rows")

    predictions = _all_of(predicted, [(place, left_out) for place in range(len(settings)) for left_out in range(FOLDS)])
    quality = binary_quality(predictions, "purchased", "predicted", ["place"], "rows")
    found = {r.place: r for r in quality.collect()}  # one row per setting
    best = max(found, key=lambda place: (found[place].weighted_f1, -place))
    dictionary = fit_dictionary(counted, "gender", "rows")
    if settings[best].model == "forest":
        model = ml.fit_forest(train, dictionary, max_depth=settings[best].max_depth)
    else:
        model = fit_logistic(settings[best], counted)
    left_out = leads.count() - usable_leads(leads).count()
    keep_model(spark, TrainedModel(model, dictionary, train, holdout_side(leads), left_out), "tuned_model")
    return spark.createDataFrame(
        [(*settings[place], r.n, r.weighted_f1, place == best) for place, r in sorted(found.items())],
        "model string, reg_param double, elastic_net double, max_depth int, rows long, weighted_f1 double, best boolean",
    )


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model on labels as captured against one on labels updated by outcomes; the better one is saved.

    Both predict the same customers, whose labels are the updated ones.
    """
    leads = latest_leads(tables.leads(spark, data_dir))
    labels = merge_labels(leads, latest_outcomes(tables.outcomes(spark, data_dir)))
    customers = labels.where(has_features(labels)).withColumnRenamed("label", "updated")
    customers = checkpoint(customers.join(leads.select("user_id", F.col("purchased").alias("current")), "user_id"))
    holdout = holdout_side(customers).where("updated IS NOT NULL").withColumnRenamed("updated", "purchased")

    trained, rows = {}, []
    for name in ("current", "updated"):
        train = training_side(customers).where(F.col(name).isNotNull()).withColumn("purchased", F.col(name))
        train, left_out = with_label(train), customers.where(F.col(name).isNull()).count()
        dictionary = fit_dictionary(train, "gender")
        trained[name] = TrainedModel(ml.fit_logistic(train, dictionary), dictionary, train, holdout, left_out)
        quality = binary_quality(ml.score(trained[name].model, holdout), "purchased", "predicted").first()
        rows.append((name, train.count(), quality.n, quality.buyers or 0, quality.accuracy, quality.weighted_f1))
    current, updated = (row[-1] or 0.0 for row in rows)
    kept = "updated" if updated > current else "current"
    keep_model(spark, trained[kept], "retrained_model")
    return spark.createDataFrame(
        [(*row, row[0] == kept) for row in rows],
        "model string, train_rows long, holdout_rows long, holdout_buyers long, accuracy double, weighted_f1 double, keep boolean",
    )
