"""Scoring requests: one authoritative row per request.

Requests can be delivered more than once. The row that counts is the one
received last, and among equal arrival times the one of the larger batch.
Requests whose chosen row lacks age or salary are counted but not scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from propensity.models.features import has_features
from propensity.operators.dedupe import latest_per_key

REQUEST_KEY = ["request_id"]
ARRIVAL_ORDER = ["received_at", "batch_id"]


SCORING_COLUMNS = ["request_id", "batch_id", "user_id", "gender", "age", "estimated_salary", "received_at"]


def chosen_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per request_id: the latest delivery.

    Request ids repeat only on re-delivery, so the window plan is used. Only
    ``columns`` (plus the key and arrival order) are kept before choosing, so
    the scan reads just those; deliveries that tie on arrival and agree on
    the kept columns give the same output whichever is picked.
    """
    if columns is not None:
        keep = list(dict.fromkeys(REQUEST_KEY + ARRIVAL_ORDER + list(columns)))
        requests = requests.select(*keep)
    return latest_per_key(requests, REQUEST_KEY, ARRIVAL_ORDER, strategy="window")


def scorable(chosen: DataFrame) -> DataFrame:
    return chosen.where(has_features(chosen))


def not_scorable(chosen: DataFrame) -> DataFrame:
    return chosen.where(~has_features(chosen))
