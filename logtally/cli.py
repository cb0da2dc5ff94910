"""Run one batch job from the command line and write its result.

    python -m logtally.cli daily_top_keywords --root /data/tables \\
        --output /data/reports/top_keywords --format parquet

On a cluster, ship the package (for example as a zip with ``--py-files``)
and submit a two-line driver script that calls ``logtally.cli.main()``.

The job name is the ``run_<name>`` function of one of the ``logtally.plans``
modules.  ``--list`` prints the available names.  The output is written with
mode ``errorifexists`` unless ``--mode`` says otherwise.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtally.plans import activity, history, journeys, keywords, landing, privacy, search, students, text, users

PLAN_MODULES = (search, keywords, journeys, activity, history, privacy, text, landing, students, users)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``run_<name>`` function of the plans modules."""
    for module in PLAN_MODULES:
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise KeyError(f"no job named {name!r}")


def job_names() -> list[str]:
    return sorted(
        attr[len("run_"):]
        for module in PLAN_MODULES
        for attr in dir(module)
        if attr.startswith("run_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a logtally batch job.")
    parser.add_argument("job", nargs="?", help="job name, such as daily_top_keywords")
    parser.add_argument("--root", help="folder holding the input tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, --root and --output are required")
    spark = SparkSession.builder.appName(f"logtally {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
