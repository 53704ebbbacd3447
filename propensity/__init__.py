"""Purchase-propensity analytics on Spark.

Loads dealer leads and scoring requests, cleans and profiles them, encodes
features, splits rows repeatably, trains and evaluates logistic regression and
random forest classifiers with MLlib, scores request batches (in batch or as a
stream), and reconciles predictions with known outcomes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
