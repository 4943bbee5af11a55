"""Command line: ``python -m salescope list`` or ``python -m salescope run <job> <tables> [--out F]``.

``run`` starts (or joins) a Spark session with the settings given to ``spark-submit`` or in
``spark-defaults.conf`` and prints the result of the job, up to ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salescope import jobs
from salescope.session import configure_for_scale
from salescope.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "location"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="salescope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=50)
    run.add_argument("--tune", action="store_true", help="size partitions and state for the input")
    args = parser.parse_args()

    catalogue = available()
    if args.command == "list":
        for name in sorted(catalogue):
            print(name)
        return
    fn = catalogue[args.job]
    spark = SparkSession.builder.appName(f"salescope-{args.job}").getOrCreate()
    if args.tune:
        configure_for_scale(spark, args.tables)
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    fn(spark, args.tables, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
