"""Run one job over a data folder from the command line.

    python -m ohlcflow list
    python -m ohlcflow <job> <data_dir> [--out <folder>] [--format parquet|csv|json] [--show N]

``<job>`` is the name of a ``run_<job>`` function in :mod:`ohlcflow.plans`
(for example ``watchlist_profit_loss_report`` or ``daily_incremental_load``).
The result is written to ``--out`` when given, else its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ohlcflow.plans import analytics, audits, deliveries, feeds, histories, jobs, reports

MODULES = (reports, analytics, audits, deliveries, feeds, histories, jobs)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("run_") and getattr(fn, "__module__", None) == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ohlcflow")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    runs = available()
    if args.job == "list":
        for name in sorted(runs):
            doc = (runs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in runs or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    spark = SparkSession.builder.appName(f"ohlcflow {args.job}").getOrCreate()
    result = runs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
