"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import duckdb_rows, normalized_rows
from propensity.plans import (
    deployed,
    leads,
    outcomes,
    publishing,
    reconciliation,
    requests,
    sales,
    training,
    uploads,
)
from propensity.streaming import jobs as streaming

SQL_DIR = Path(__file__).resolve().parents[1] / "propensity" / "plans"
MODULES = [deployed, leads, outcomes, publishing, reconciliation, requests, sales, training, uploads, streaming]
TABLES = ["leads", "score_requests", "outcomes", "csv_lines", "dealers", "model_weights", "category_codes",
          "forest_nodes"]
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, medium_dir, name):
    compare(spark, medium_dir, name)


def compare(spark, data_dir: str, name: str) -> None:
    df = job(name)(spark, data_dir)
    expected = duckdb_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text(), TABLES)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalized_rows(got) == normalized_rows(expected)


# The damaged forest table of the odd tables is scored by a documented rule
# (broken paths cast no vote) that the recursive SQL walk does not follow.
ODD_CASES = [c for c in CASES if "forest" not in c and c not in (
    "classification_metrics_saved", "confusion_matrix_saved", "predicted_positive_rate_saved", "prediction_vs_outcome")]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_tables(spark, name):
    from conftest import data_root

    compare(spark, str(data_root() / "odd"), name)
