"""Run one job from the command line.

    python -m driftwood word_totals /data/tables --output /data/out/word_totals
    python -m driftwood cdc_net_changes /data/tables --show 20
    python -m driftwood running_word_totals /data/tables --explain

The job's result is written as Parquet to ``--output`` or previewed with ``--show``.
Streaming jobs process everything available and stop; their state and outputs live under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from driftwood.plans import changes, events, people, words
from driftwood.session import RECOMMENDED_CONF

MODULES = (words, events, people, changes)


def jobs() -> dict:
    """Every job of ``driftwood.plans`` taking (spark, tables_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m driftwood", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(available), metavar="job",
                        help="job to run (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs with what each computes")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job "
                             "(streaming jobs still run to produce their output table)")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are required")

    builder = SparkSession.builder.appName(f"driftwood-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
        return
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
