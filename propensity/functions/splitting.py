"""Column expressions that assign customers to the training or holdout side.

The split is a pure function of the customer key: the first 8 hex digits of
MD5('<seed>:<user_id>'), read as an unsigned number, modulo 10000. Buckets
below 7000 train. It does not depend on partitioning or row order, and all
rows of one customer land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed and train share of the project's 70/30 split.
SPLIT_SEED = 5043
BUCKETS = 10000
TRAIN_BUCKETS = 7000


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    first8 = F.substring(F.md5(text), 1, 8)
    return (F.conv(first8, 16, 10).cast("long") % BUCKETS).cast("int")


def is_train(key: Column, seed: int = SPLIT_SEED, train_buckets: int = TRAIN_BUCKETS) -> Column:
    return split_bucket(key, seed) < train_buckets
