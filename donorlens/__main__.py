"""Run one job from the command line.

    python -m donorlens JOB TABLES_DIR [--out PATH] [--show N]

TABLES_DIR holds ``<table>.parquet`` for each raw table.  With ``--out`` the
result is written there as Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from donorlens import jobs
from donorlens.plans import blocks
from donorlens.session import build_session

MODULES = (jobs, blocks)


def job_functions() -> dict:
    return {n: f for m in MODULES for n, f in inspect.getmembers(m, inspect.isfunction)
            if f.__module__ == m.__name__ and not n.startswith("_")}


def job_names() -> list[str]:
    return sorted(job_functions())


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="donorlens")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()
    df = job_functions()[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
