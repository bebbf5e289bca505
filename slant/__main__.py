"""Run one slant job from the command line.

    python -m slant JOB DATA_DIR [--output PATH] [--show N]
    spark-submit --py-files slant.zip slant/__main__.py train_final_model /data/articles

``JOB`` is a job name from ``slant.plans`` (for example ``error_analysis_report``
or ``models.error_analysis_report``).  The result is written as Parquet to
``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("audit", "splits", "features", "models", "experiments", "ingest", "incoming", "review")


def resolve(job: str):
    """The job function named ``job`` (``name`` or ``module.name``)."""
    if "." in job:
        module, name = job.rsplit(".", 1)
        candidates = [module]
    else:
        name, candidates = job, list(MODULES)
    for module in candidates:
        mod = importlib.import_module(f"slant.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job '{job}'")


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="slant", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"slant-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
