"""Jobs over the labelled leads: profiles, quality, dictionaries and splits."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.splitting import SPLIT_SEED, TRAIN_BUCKETS, split_bucket
from propensity.models.features import rows_left_out, training_side, usable_leads
from propensity.models.training import assembler, gender_stage
from propensity.operators.dedupe import latest_per_key
from propensity.operators.indexing import CategoryDictionary, fit_dictionary, label_index, value_counts
from propensity.operators.joins import join_small
from propensity.operators.profile import column_profile
from propensity.operators.ranking import numbered
from propensity.plans.common import run_dir, write_and_read
from propensity.sources import tables
from propensity.streaming.runner import append_new_files

LEAD_COLUMNS = [
    "user_id",
    "gender",
    "age",
    "estimated_salary",
    "purchased",
    "dealer_code",
    "source",
    "captured_at",
    "notes",
]


def _most_frequent_first(counts: DataFrame, rank: str) -> DataFrame:
    return numbered(counts, [F.desc("rows"), F.asc("gender")], rank)


def training_dictionary(leads: DataFrame) -> CategoryDictionary:
    """Gender dictionary learned from the usable training rows of leads."""
    return fit_dictionary(training_side(usable_leads(leads)), "gender")


def profile_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each lead column."""
    leads = tables.leads(spark, data_dir)
    return column_profile(
        leads, ["user_id", "gender", "age", "estimated_salary", "purchased"], text_columns=["gender"]
    )


def preview_leads(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` leads in a repeatable order (a distributed top-k)."""
    leads = tables.leads(spark, data_dir)
    order = ["user_id", "captured_at", "purchased", "estimated_salary", "age", "gender"]
    return leads.drop("notes").orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def leads_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls and distinct values; per table: exact and key repeats.

    Rows are first grouped by all columns (distinct rows with multiplicity,
    combined map-side), then one aggregation over the groups yields every
    table-level count, and one unpivot of the groups counts distinct values
    of all columns in a single shuffle.
    """
    leads = tables.leads(spark, data_dir).select(*LEAD_COLUMNS)
    grouped = leads.groupBy(*LEAD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    totals = grouped.agg(
        F.sum(copies).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("user_id").alias("distinct_users"),
        *[F.sum(F.when(F.col(c).isNull(), copies).otherwise(0)).alias(f"nulls_{c}") for c in LEAD_COLUMNS],
    )
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows"),
                        F.col(f"nulls_{c}").alias("nulls"),
                        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeat_rows"),
                        (F.col("rows") - F.col("distinct_users")).alias("repeated_key_rows"),
                    )
                    for c in LEAD_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.*")
    # Instants as numbers: as local time, two that are an hour apart can read the same.
    as_text = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.unix_micros(c) if c == "captured_at" else F.col(c)).cast("string").alias("value"),
        )
        for c in LEAD_COLUMNS
    ]
    values = (
        grouped.select(F.explode(F.array(*as_text)).alias("kv"))
        .select("kv.column_name", "kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    # One row per lead column on each side, so broadcasting is bounded.
    return stacked.join(F.broadcast(values), "column_name", "left").select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        F.col("exact_repeat_rows").cast("long"),
        F.col("repeated_key_rows").cast("long"),
    )


def reject_incomplete_rows(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Lead rows that cannot train, with the names of their missing columns.

    The rejected rows are written apart from the training input.
    """
    leads = tables.leads(spark, data_dir)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("age", "estimated_salary", "purchased")]),
        lambda x: x.isNotNull(),
    )
    rejected = rows_left_out(leads).select(
        "user_id", "captured_at", "gender", "age", "estimated_salary", "purchased", missing.alias("missing")
    )
    if write:
        return write_and_read(rejected, f"{run_dir(spark, 'rejected_leads')}/rejected")
    return rejected


def gender_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw gender value (null as its own row) and the frequency rank."""
    leads = tables.leads(spark, data_dir)
    ranked = _most_frequent_first(value_counts(leads, "gender"), "rank")
    unnamed = leads.where("gender IS NULL").groupBy("gender").agg(F.count(F.lit(1)).alias("rows"))
    return ranked.withColumn("rank", F.col("rank").cast("int")).unionByName(unnamed, allowMissingColumns=True)


def label_balance_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer share among labelled leads per dealer, plus an overall 'ALL' row."""
    leads = tables.leads(spark, data_dir).where(F.col("purchased").isNotNull())
    rolled = leads.rollup("dealer_code").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.sum(F.when(F.col("purchased") == 1, 1).otherwise(0)).cast("long").alias("buyers"),
    )
    rolled = rolled.withColumn("is_all", F.col("dealer_code").isNull())
    dealers = tables.dealers(spark, data_dir).select("dealer_code", "region")
    joined = join_small(rolled, dealers, "dealer_code", how="left")
    return joined.select(
        F.when(F.col("is_all"), F.lit("ALL")).otherwise(F.col("dealer_code")).alias("dealer_code"),
        F.when(F.col("is_all"), F.lit(None).cast("string")).otherwise(F.col("region")).alias("region"),
        F.col("labelled_rows").cast("long"),
        F.col("buyers").cast("long"),
        (F.col("buyers") / F.col("labelled_rows")).alias("buyer_rate"),
    )


def approx_quantiles_leads(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of age and salary with an exact count of values.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank
    error is at most n / accuracy.
    """
    leads = tables.leads(spark, data_dir)
    probs = [0.25, 0.5, 0.75]
    one = leads.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q_{c}")
            for c in ("age", "estimated_salary")
        ],
        *[F.count(F.col(c)).alias(f"n_{c}") for c in ("age", "estimated_salary")],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(p).alias("p"),
            F.col(f"n_{c}").cast("long").alias("n"),
            F.col(f"q_{c}")[i].cast("double").alias("value"),
        )
        for c in ("age", "estimated_salary")
        for i, p in enumerate(probs)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def index_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender dictionary learned on training rows, most frequent first."""
    counts = value_counts(training_side(usable_leads(tables.leads(spark, data_dir))), "gender")
    return _most_frequent_first(counts, "code").withColumn("code", F.col("code").cast("double"))


def apply_gender_index_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's gender coded by the training dictionary; unseen and null get k."""
    leads = tables.leads(spark, data_dir)
    stage = gender_stage(training_dictionary(leads))
    return stage.transform(leads.select("user_id", "captured_at", "gender")).select(
        "user_id", "captured_at", "gender", F.col("gender_code").cast("double")
    )


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes of purchased: by frequency (ties compared as text) and by value."""
    return label_index(tables.leads(spark, data_dir), "purchased")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's three feature slots for every lead with both numbers known.

    Built with the same MLlib stages the models use, then unpacked to doubles.
    """
    leads = tables.leads(spark, data_dir)
    usable = leads.where(F.col("age").isNotNull() & F.col("estimated_salary").isNotNull())
    coded = gender_stage(training_dictionary(leads)).transform(usable)
    out = assembler().transform(coded).withColumn("_v", vector_to_array(F.col("features")))
    return out.select(
        "user_id",
        "captured_at",
        F.col("_v")[0].alias("f_age"),
        F.col("_v")[1].alias("f_salary"),
        F.col("_v")[2].alias("f_gender"),
        F.col("purchased").cast("double").alias("label"),
    )


def split_train_holdout_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: hash bucket, side of the split and number of lead rows."""
    leads = tables.leads(spark, data_dir)
    per_user = leads.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    bucket = split_bucket(F.col("user_id"), SPLIT_SEED)
    return per_user.select(
        "user_id", bucket.alias("bucket"), (bucket < TRAIN_BUCKETS).alias("is_train"), F.col("rows").cast("long")
    )


def split_random_seeded(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows on each side of a seeded 70/30 ``randomSplit`` (row-level draws; sides depend on layout)."""
    leads = tables.leads(spark, data_dir).select("user_id")  # a split sorts whole rows
    train, holdout = leads.randomSplit([0.7, 0.3], seed)
    t = train.agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("train"))
    h = holdout.agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("holdout"))
    return t.unionByName(h).select("side", F.col("rows").cast("long"))


LATEST_LEAD_ORDER = ["captured_at", "purchased", "estimated_salary", "age", "gender"]


def latest_leads(leads: DataFrame) -> DataFrame:
    """One row per user_id: its latest captured version and its version count."""
    rows = leads.select(*LEAD_COLUMNS).distinct()
    latest = latest_per_key(
        rows, ["user_id"], LATEST_LEAD_ORDER, extra_aggs=[F.count(F.lit(1)).alias("versions")]
    )
    return latest.select(
        "user_id",
        "gender",
        "age",
        "estimated_salary",
        "purchased",
        "dealer_code",
        "source",
        "captured_at",
        F.col("versions").cast("long"),
    )


def upsert_latest_leads(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge leads into a keyed customer table and return the table.

    The table is a log of lead versions: a merge appends the files that arrived since
    the last call with the same ``state_dir``, and the latest version per user is
    derived from all stored versions. Merging any batches in any order, or the same
    batch twice, gives the same table.
    """
    folder = state_dir or run_dir(spark, "customer_table")
    return latest_leads(append_new_files(spark, tables.table_path(data_dir, tables.LEADS), folder, LEAD_COLUMNS))
