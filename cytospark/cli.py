"""Run a job from the command line.

    python -m cytospark list
    python -m cytospark run JOB FOLDER [--output PATH] [--rows N]

``FOLDER`` holds the Parquet tables. With ``--output`` the job's result is
written there as Parquet (replacing earlier output); otherwise its first rows
are shown. Jobs that read raw CSV folders have their own functions in
``cytospark.plans.files`` and ``cytospark.streaming.ingest``.
"""

from __future__ import annotations

import argparse
import sys

from cytospark.plans import (
    acquisition,
    clustering,
    comparison,
    counting,
    events,
    incremental,
    labels,
    metadata,
    normalization,
    outliers,
    populations,
    projection,
    quality,
)
from cytospark.plans import files as file_jobs
from cytospark.streaming import kmeans as stream_kmeans
from cytospark.streaming import monitoring


def jobs() -> dict:
    """Every job that runs on a folder of tables, by name."""
    modules = [counting, quality, clustering, outliers, file_jobs, incremental, monitoring, stream_kmeans]
    modules += [events, acquisition, metadata, normalization, projection, populations, labels, comparison]
    found = {}
    for module in modules:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "folder"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cytospark", description="Run a cytometry job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    from cytospark.session import ensure_checkpoint_dir

    spark = SparkSession.builder.appName(f"cytospark-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
