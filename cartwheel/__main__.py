"""Run one job from the command line.

    python -m cartwheel gold.gold_star_refresh /data/shop --output /data/out/star
    python -m cartwheel reports.average_order_value /data/shop --show 20

The job is ``<module>.<function>`` under ``cartwheel.plans``; it receives the
session and the folder holding the input tables. The result is written as
Parquet to ``--output`` or its first rows are printed. Jobs write their own
tables under ``spark.checkpoint.dir``, which must name a folder shared by the
cluster (``--checkpoint-dir`` sets it when the session has none).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module:
        raise SystemExit(f"job must look like <module>.<function>, got {job!r}")
    return getattr(importlib.import_module(f"cartwheel.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> under cartwheel.plans, e.g. gold.gold_star_refresh")
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables, if the session has none")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"cartwheel {args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
