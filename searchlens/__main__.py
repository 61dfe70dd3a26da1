"""Run one job from the command line and write its result as Parquet.

    spark-submit searchlens/__main__.py JOB DATA_DIR OUTPUT [--set NAME=VALUE ...] [--show N]
    python -m searchlens lookup_keyword /data/tables /data/out --set keyword=Fox

``DATA_DIR`` holds the input tables as ``<table>.parquet``; the result is
written to ``OUTPUT`` (which must not exist).  ``python -m searchlens list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from searchlens.plans import JOBS
from searchlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="searchlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, such as k=100 or keyword=Fox")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    params = dict(_parameter(JOBS[args.job], item) for item in args.set)
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir, **params)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


def _parameter(job: Callable, item: str) -> tuple[str, object]:
    """``NAME=VALUE`` with the value in the type of the job's default for it (text without one)."""
    name, _, text = item.partition("=")
    declared = inspect.signature(job).parameters.get(name)
    if declared is None:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    default = declared.default
    return name, type(default)(text) if type(default) in (int, float) else text


if __name__ == "__main__":
    sys.exit(main())
