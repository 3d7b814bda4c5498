"""Run one job over a table folder from the command line.

    spark-submit -m ledgerflow <job> <table folder> [--output PATH] [--show N]

``<job>`` is any function of ``ledgerflow.plans.folder_jobs`` (for example
``batch_ingest``, ``build_star_schema`` or ``profile_report``). The result is
written as Parquet to ``--output`` when given, else its first rows are shown.
The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import folder_jobs
from ledgerflow.session import apply_recommended_conf


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(folder_jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == folder_jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables", help="folder holding the input tables as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = getattr(folder_jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
