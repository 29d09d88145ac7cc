"""Run one job from the command line.

    python -m jobmart plans.reports.report_avg_salary /data/jobboard [--show 20] [--out /data/out]

The job is named by its module path under `jobmart` and its function name; it
receives a session and the folder of tables.  `--show` prints rows, `--out`
writes the result as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from jobmart.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    if not module:
        raise SystemExit(f"expected <module>.<function>, got {path!r}")
    return getattr(importlib.import_module(f"jobmart.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m jobmart")
    p.add_argument("job", help="module path and function, e.g. plans.reports.report_avg_salary")
    p.add_argument("tables_dir", help="folder holding <table>.parquet files")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]; omit on a cluster")
    p.add_argument("--checkpoint-dir", default=None, help="shared folder for intermediate tables and outputs")
    p.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    p.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    args = p.parse_args(argv)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = resolve(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
