"""Command line: run one job over a folder of raw tables and write its result.

    python -m padron student_summary /data/raw /data/out/dataset_final
    python -m padron full_refresh /data/raw /data/out/run_row --option run_id=20250101000000-000001

The result is written as Parquet (``--format`` csv or json also work);
``--option name=value`` passes keyword arguments to the job.
"""

from __future__ import annotations

import argparse
import inspect

from padron import jobs
from padron.session import build_session


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f)
        and f.__module__ == jobs.__name__
        and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="padron", description="Run a consolidation job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the raw Parquet tables")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--option", action="append", default=[], help="keyword argument as name=value")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    options = dict(o.split("=", 1) for o in args.option)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
