"""Command-line runner: ``python -m vitrine <job> <data_dir> [options]``, or
``spark-submit vitrine/__main__.py <job> <data_dir> [options]`` on a cluster.

Runs one job over the tables in ``data_dir`` and either shows the first rows or
writes the whole result to ``--output`` as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from vitrine.plans import retail_jobs, shop_jobs
from vitrine.session import build_session
from vitrine.streaming import jobs as stream_jobs

MODULES = (retail_jobs, shop_jobs, stream_jobs)


def job_names() -> list[str]:
    names = set()
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    names.add(name)
    return sorted(names)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    parser.add_argument("job", help="job name, e.g. nightly_dashboard_refresh")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--as-of", help="reference time, e.g. '2026-07-01 00:00:00'")
    parser.add_argument("--out-dir", help="folder for written outputs (default: below spark.checkpoint.dir)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    fn = find_job(args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        as_of = datetime.fromisoformat(args.as_of)
        default = params["as_of"].default
        kwargs["as_of"] = as_of.replace(tzinfo=default.tzinfo) if isinstance(default, datetime) else as_of
    if args.out_dir and "out_dir" in params:
        kwargs["out_dir"] = args.out_dir
    spark = build_session(f"vitrine-{args.job}")
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
