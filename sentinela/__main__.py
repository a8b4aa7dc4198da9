"""Run one job over a folder of input tables from the command line.

    python -m sentinela JOB TABLES_DIR [--set name=value ...] [--out PATH]

Under ``spark-submit``, ship the package with ``--py-files`` and submit this
file with the same arguments; cluster settings (``spark.checkpoint.dir`` above
all) come from ``--conf``. Parameters are passed by name as text, for example
``--set uf=SP --set lo=2021-01-03``. With ``--out`` the job's result is written
there as Parquet; without it the number of result rows is printed. Jobs that
publish a table write it below the shared folder either way.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sentinela.plans import jobs


def job_names() -> list[str]:
    """Public jobs: functions of ``jobs`` taking ``(spark, tables_dir, ...)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sentinela", description="Run one surveillance job over a table folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per input table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter, repeatable")
    parser.add_argument("--out", help="write the result here as Parquet")
    return parser.parse_args(argv)


def job_parameters(job: str, pairs: list[str]) -> dict[str, str]:
    """``name=value`` pairs checked against the job's keyword parameters."""
    allowed = set(inspect.signature(getattr(jobs, job)).parameters) - {"spark", "tables_dir"}
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in allowed:
            raise SystemExit(f"{job}: unknown parameter {pair!r}; known: {', '.join(sorted(allowed))}")
        params[name] = value
    return params


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    params = job_parameters(args.job, args.set)
    spark = SparkSession.builder.appName(f"sentinela-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
