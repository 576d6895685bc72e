"""Command line: run the warehouse load, refresh one table, or run one job.

    python -m reviewhouse load SOURCE_DIR STORE_ROOT
    python -m reviewhouse refresh JOB SOURCE_DIR STORE_ROOT [--table NAME]
    python -m reviewhouse run JOB SOURCE_DIR OUTPUT_PATH
    python -m reviewhouse list

``SOURCE_DIR`` holds the raw inputs as Parquet files.  ``load`` builds the
eight warehouse tables into the versioned store at ``STORE_ROOT`` and
prints the per-table row report and the number of key or reference
violations; ``refresh`` replaces one table of the store by a job's result (a
dimension, a fact table, rejected rows) and prints the rows written; ``run``
writes one job's result as Parquet to a new folder.
Use ``spark-submit -m``-style launchers or plain ``python -m`` with the
cluster's Spark configuration; ``--local`` starts a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewhouse import jobs


def job_names() -> list[str]:
    """Public (spark, source_dir) jobs of ``reviewhouse.jobs``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewhouse", description=__doc__.splitlines()[0])
    parser.add_argument("--local", action="store_true", help="run on a local session (local[*])")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="build and write the warehouse")
    load.add_argument("source_dir")
    load.add_argument("store_root")
    refresh = sub.add_parser("refresh", help="run one job and replace a table of the store by its result")
    refresh.add_argument("job", choices=job_names())
    refresh.add_argument("source_dir")
    refresh.add_argument("store_root")
    refresh.add_argument("--table", help="name of the table; the job's name if left out")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("output_path")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from reviewhouse.session import build_session

    spark = build_session(master="local[*]" if args.local else None)
    if args.command == "load":
        from reviewhouse.plans.warehouse import RawInputs, load_warehouse
        from reviewhouse.sources.store import TableStore

        report, violations = load_warehouse(
            RawInputs.from_folder(spark, args.source_dir), TableStore(spark, args.store_root)
        )
        for row in report.collect():
            print(f"{row.table_name}\t{row.rows_written}")
        print(f"violations\t{violations.count()}")
        return 0
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.command == "refresh":
        from reviewhouse.operators.constraints import conform
        from reviewhouse.schemas import TABLE_SCHEMAS
        from reviewhouse.sources.store import TableStore

        table = args.table or args.job
        if table in TABLE_SCHEMAS:
            result = conform(result, TABLE_SCHEMAS[table])
        print(f"{table}\t{TableStore(spark, args.store_root).overwrite(table, result)}")
        return 0
    result.write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
