"""Command line: run one job over a folder of input tables.

    python -m ledgerline list
    python -m ledgerline run top_selling_suppliers --tables /data/sales [--out /data/out/top] [--show 20]

``--out`` writes the result as Parquet to a new folder (an existing one is
refused); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import loading, reports
from ledgerline.session import build_session


def jobs() -> dict:
    found = {}
    for module in (reports, loading):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = build_session()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
