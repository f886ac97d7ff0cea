"""Run one job from the command line.

    python -m tillflow category_breakdown /data/shop --show 20
    python -m tillflow report_markdown /data/shop --out /data/reports/today
    python -m tillflow --list

The data folder holds transactions.parquet, tx_messages.parquet and
offset_log.parquet. ``--out`` writes the result as Parquet (or text for the
Markdown report) to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillflow.plans import batch_jobs, bus_jobs, customers, maintenance, stream_jobs


def jobs() -> dict:
    """Job name -> function taking (spark, data_dir)."""
    table = {}
    for module in (batch_jobs, bus_jobs, customers, maintenance, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                table[name.removesuffix("_job")] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillflow", description="Run one tillflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the shop's tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillflow-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        if result.columns == ["report"]:
            result.coalesce(1).write.mode("errorifexists").text(args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
