"""Run one job from the command line.

    spark-submit --py-files recurwise.zip recurwise/__main__.py JOB TABLES_DIR [--output PATH]
    python -m recurwise JOB TABLES_DIR --local [--show N]

JOB is any function of ``recurwise.jobs`` (for example ``warehouse_refresh``
or ``mart_mrr_daily``); ``--param name=value`` sets its other parameters
(dates as YYYY-MM-DD). The result is written as Parquet to ``--output``
(which must not exist yet) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from recurwise import jobs
from recurwise.session import local_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def job_params(job, pairs: list[str]) -> dict:
    """Parse NAME=VALUE pairs by the job's parameter defaults: dates,
    datetimes, numbers and text."""
    sig = inspect.signature(job)
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in sig.parameters:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = sig.parameters[name].default
        if isinstance(default, dt.datetime):
            out[name] = dt.datetime.fromisoformat(value)
        elif isinstance(default, dt.date):
            out[name] = dt.date.fromisoformat(value)
        elif isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recurwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--local", action="store_true", help="run in a local session")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, for example as_of=2026-07-27 or root=/warehouse")
    args = parser.parse_args(argv)
    job = available_jobs()[args.job]
    params = job_params(job, args.param)
    spark = local_session() if args.local else SparkSession.builder.appName("recurwise").getOrCreate()
    result = job(spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
