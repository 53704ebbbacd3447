"""Streams over files that arrive in several drops, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensity.operators.keyed import CommitLog
from propensity.plans.outcomes import latest_outcomes
from propensity.streaming.jobs import ScoredRequestLog
from propensity.streaming.runner import parquet_stream, run_until_caught_up

T0 = dt.datetime(2025, 5, 1, 12, 0)
REQUEST_SCHEMA = (
    "request_id long, batch_id long, user_id long, gender string, age int, estimated_salary int, "
    "dealer_code string, channel string, requested_at timestamp, received_at timestamp"
)


ARROW_TYPES = {"long": "int64", "int": "int32", "string": "string", "double": "float64"}


def drop_file(folder, name, rows, schema):
    """Write ``rows`` as one Parquet file in ``folder``, as an upload would land."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    fields = [part.strip().split(" ") for part in schema.split(",")]
    types = [pa.timestamp("us", tz="UTC") if t == "timestamp" else pa.type_for_alias(ARROW_TYPES[t]) for _, t in fields]
    arrow_schema = pa.schema([(n, t) for (n, _), t in zip(fields, types)])
    columns = [pa.array([row[i] for row in rows], type=t) for i, t in enumerate(types)]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_arrays(columns, schema=arrow_schema), str(folder / name))


def request(rid, batch, age, minutes, user=7, gender="Male"):
    at = T0 + dt.timedelta(minutes=minutes)
    return (rid, batch, user, gender, age, 50000, "DLR001", "web", T0, at)


@pytest.fixture()
def model_dir(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    for name in ("model_weights", "category_codes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("compact_every", [50, 1])
def test_scoring_stream_keeps_latest_delivery_across_restarts(spark, model_dir, tmp_path, monkeypatch, compact_every):
    from propensity.streaming import jobs

    monkeypatch.setattr(jobs, "COMPACT_EVERY", compact_every)
    source = tmp_path / "incoming"
    log = ScoredRequestLog(spark, str(tmp_path / "out"), "lr_2class_v2", model_dir)
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        run_until_caught_up(parquet_stream(spark, str(source)), log.on_batch, checkpoint)

    drop_file(source, "a.parquet", [request(1, 0, 30, 1), request(2, 0, None, 2), request(4, 0, 50, 9)],
              REQUEST_SCHEMA)
    run()
    drop_file(source, "b.parquet",
              [request(1, 1, 60, 5), request(3, 1, 40, 3), request(4, 2, 20, 4), request(3, 1, 40, 3)],
              REQUEST_SCHEMA)
    run()
    run()
    table = {r.request_id: r for r in log.table().collect()}
    assert sorted(table) == [1, 3, 4]
    assert table[1].batch_id == 1 and table[1].age == 60
    assert table[4].batch_id == 0 and table[4].age == 50
    assert log.not_scored.read().select("request_id").collect()[0][0] == 2


def test_outcome_stream_merges_out_of_order(spark, tmp_path):
    schema = "outcome_id long, user_id long, purchased int, price_paid double, source string, recorded_at timestamp"
    drops = [
        [(10, 1, 1, 9.0, "survey", T0), (11, 2, 0, None, "dealer_crm", T0)],
        [(9, 1, 0, None, "dealer_crm", T0 - dt.timedelta(days=1)), (12, 2, None, None, "survey", T0 + dt.timedelta(1))],
        [(13, 2, 1, 5.0, "manual_fix", T0), (10, 1, 1, 9.0, "survey", T0)],
    ]
    log = CommitLog(spark, str(tmp_path / "log"))

    def on_batch(rows, epoch):
        log.append(rows.where(F.col("purchased").isNotNull()).dropDuplicates(), epoch)

    for i, rows in enumerate(drops):
        drop_file(tmp_path / "src", f"d{i}.parquet", rows, schema)
        run_until_caught_up(parquet_stream(spark, str(tmp_path / "src")), on_batch, str(tmp_path / "ck"))
    everything = spark.createDataFrame([r for d in drops for r in d], schema)
    got = sorted(tuple(r) for r in latest_outcomes(log.read()).collect())
    expected = sorted(tuple(r) for r in latest_outcomes(everything).collect())
    assert got == expected
    by_user = {r[0]: r for r in got}
    assert by_user[2][1] == 13 and by_user[2][6] == 2
    assert by_user[1][1] == 10 and by_user[1][6] == 2


def test_hourly_counts_include_late_rows_within_the_watermark(spark, model_dir, tmp_path):
    import os
    import time
    from pathlib import Path

    from propensity.streaming.jobs import stream_hourly_scoring_counts

    data = Path(model_dir)
    source = data / "score_requests.parquet"

    def at(hours, minutes=0):
        return T0 + dt.timedelta(hours=hours, minutes=minutes)

    # Made-up requests: (request_id, batch, age, requested_at, received_at, dealer).
    first = [
        (1, 0, 7, "Male", 30, 50000, "DLR001", "web", at(100), at(100, 1)),
        (2, 0, 7, "Male", None, 50000, "DLR001", "web", at(100, 5), at(100, 6)),
        (3, 0, 8, "Female", 60, 150000, "DLR002", "web", at(101), at(101, 1)),
    ]
    second = [
        (4, 1, 9, "Male", 45, 90000, "DLR001", "web", at(70), at(106)),
        (1, 1, 7, "Male", 30, 50000, "DLR001", "web", at(100), at(105)),
        (5, 1, 9, "Female", 50, 80000, "DLR002", "web", at(101, 30), at(101, 31)),
    ]
    drop_file(source, "a.parquet", first, REQUEST_SCHEMA)
    time.sleep(1.1)
    drop_file(source, "b.parquet", second, REQUEST_SCHEMA)
    os.utime(source / "b.parquet")
    got = {(r.window_start, r.dealer_code): (r.requests, r.scored) for r in
           stream_hourly_scoring_counts(spark, str(data)).collect()}
    assert got == {
        (at(100), "DLR001"): (2, 1),
        (at(101), "DLR002"): (2, 2),
        (at(70), "DLR001"): (1, 1),
    }
