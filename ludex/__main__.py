"""Command-line runner: ``python -m ludex JOB ROOT OUTPUT [--format parquet]``.

Runs one registered job over the raw tables in ``ROOT`` (any Hadoop URI) and
writes its result to ``OUTPUT``.  ``python -m ludex --list`` prints the jobs.
Cluster settings (master, executors, ``spark.checkpoint.dir``) come from
``spark-submit`` as usual; the runner only adds the settings in
``ludex.session.RECOMMENDED_CONF`` that are not already set.  ``--set`` passes
a job's own options, such as the folder in which it keeps its state.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ludex.plans.registry import QUERIES
from ludex.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ludex", description="Run one catalogue job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json", "noop"))
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job, e.g. state_dir=PATH")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if not (args.job and args.root and (args.output or args.format == "noop")):
        parser.error("JOB, ROOT and OUTPUT are required")
    if args.job not in QUERIES:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"ludex-{args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
            except Exception:
                pass  # static settings can only come from spark-submit
    result = QUERIES[args.job](spark, args.root, **dict(option.split("=", 1) for option in args.set))
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    if args.format == "noop":
        writer.save()
    else:
        writer.save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
