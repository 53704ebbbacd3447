"""Run one job from the command line.

    python -m propensity JOB DATA_DIR [--show N | --out PATH]

JOB is the name of a job function (for example ``reconcile_saved_predictions``)
and DATA_DIR the folder of Parquet tables. The result is shown (first N rows)
or written as Parquet to PATH. Session settings come from ``spark-submit`` or
``spark-defaults.conf``; jobs that write tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from propensity.plans import (
    deployed,
    end_to_end,
    evaluation,
    leads,
    monitoring,
    outcomes,
    publishing,
    reconciliation,
    requests,
    training,
    uploads,
)
from propensity.streaming import jobs as streaming

MODULES = [deployed, end_to_end, evaluation, leads, monitoring, outcomes, publishing, reconciliation, requests,
           training, uploads, streaming]


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the job modules taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m propensity", description="Run one purchase-propensity job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("data_dir")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    out.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"propensity-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
