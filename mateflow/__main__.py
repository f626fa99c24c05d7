"""Run one job from the command line: ``python -m mateflow JOB TABLES_DIR [--show N | --output PATH]``.

JOB is the name of a report, check or write job (``production_by_lot``, ``load_incoming_harvests``,
...) or of a stream (``run_monthly_production``, ...). The result is shown, or written as Parquet to
PATH, which must not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from mateflow.plans import loads, reports, writes
from mateflow.session import build_session
from mateflow.streaming import jobs as streams


def available_jobs() -> dict:
    """Every public job taking (spark, tables_dir, ...) and returning a DataFrame, by name."""
    found = {}
    for module in (reports, writes, loads, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            returns_frame = returns == "DataFrame" or getattr(returns, "__name__", "") == "DataFrame"
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m mateflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the report day, for date-relative jobs")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    out.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session()
    job = jobs[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --as-of")
        kwargs["as_of"] = args.as_of
    result = job(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
