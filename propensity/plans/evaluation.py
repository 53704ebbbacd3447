"""Choosing how to act on model scores: quality at every probability cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.models import training as ml
from propensity.plans.training import train_logistic

# Score histogram resolution and the cut-offs reported (0.05, 0.10, ..., 0.95).
BINS = 1000
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_curve(scored: DataFrame, label: str = "purchased", score: str = "prob_buy") -> DataFrame:
    """Precision, recall and F1 of predicting buyers when the score exceeds each cut-off.

    Rows are counted into a fixed histogram of scores on the executors (one
    row per bin, combined map-side), so the curve costs one pass over the
    scored rows and what follows works on 1,000 rows whatever the data size.
    A row counts as a predicted buyer at cut-off t when its score is above t;
    cut-offs fall on bin edges, and rows exactly on an edge are kept apart.
    """
    scaled = F.col(score) * BINS
    edge = scaled == F.floor(scaled)
    buyer = F.col(label) == 1
    hist = (
        scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
        .groupBy(F.least(F.floor(scaled), F.lit(BINS - 1)).cast("int").alias("bin"))
        .agg(
            F.sum(F.when(buyer, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(~buyer, 1).otherwise(0)).alias("neg"),
            F.sum(F.when(buyer & edge, 1).otherwise(0)).alias("pos_edge"),
            F.sum(F.when(~buyer & edge, 1).otherwise(0)).alias("neg_edge"),
        )
    )
    spark = scored.sparkSession
    bins = spark.range(BINS).select(F.col("id").cast("int").alias("bin")).join(hist, "bin", "left").na.fill(0)
    # Rows at or above each bin: a running sum from the top bin down (1,000 rows by construction).
    down = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cumulative = bins.select(
        "bin",
        (F.sum("pos").over(down) - F.col("pos_edge")).alias("true_pos"),
        (F.sum("neg").over(down) - F.col("neg_edge")).alias("false_pos"),
        F.sum("pos").over(everything).alias("buyers"),
    )
    cuts = spark.createDataFrame([(t, int(round(t * BINS))) for t in THRESHOLDS], "threshold double, bin int")
    curve = cuts.join(F.broadcast(cumulative), "bin")
    predicted = F.col("true_pos") + F.col("false_pos")
    precision = F.when(predicted > 0, F.col("true_pos") / predicted)
    recall = F.when(F.col("buyers") > 0, F.col("true_pos") / F.col("buyers"))
    return curve.select(
        "threshold",
        predicted.cast("long").alias("predicted_buyers"),
        F.col("true_pos").cast("long"),
        F.col("false_pos").cast("long"),
        (F.col("buyers") - F.col("true_pos")).cast("long").alias("false_neg"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("f1"),
    )


def threshold_sweep_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the trained logistic model at cut-offs 0.05 to 0.95."""
    trained = train_logistic(spark, data_dir)
    return threshold_curve(ml.score(trained.model, trained.holdout))



def calibration_table(
    scored: DataFrame, label: str = "purchased", score: str = "prob_buy", bands: int = 10
) -> DataFrame:
    """Per band of predicted probability: rows, mean prediction and observed buyer rate.

    One aggregation keyed by the band (at most ``bands`` groups, combined
    map-side); a well-calibrated model has mean prediction close to the rate.
    """
    band = F.least(F.floor(F.col(score) * bands), F.lit(bands - 1)).cast("int")
    labelled = scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    return labelled.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_prob_buy"),
        F.avg(F.col(label).cast("double")).alias("buyer_rate"),
    ).select(
        "band",
        (F.col("band") / F.lit(float(bands))).alias("prob_from"),
        ((F.col("band") + 1) / F.lit(float(bands))).alias("prob_to"),
        F.col("rows").cast("long"),
        "mean_prob_buy",
        "buyer_rate",
    )


def calibration_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the trained logistic model on holdout rows, by tenths of probability."""
    trained = train_logistic(spark, data_dir)
    return calibration_table(ml.score(trained.model, trained.holdout))
