"""Command line: list the reports or run one over a folder of tables.

    python -m tally list
    python -m tally run top_products_by_units --tables /data/sales --set k=20 --show 20
    python -m tally run territory_year_sales --tables /data/sales --output /data/out/tys

``--set name=value`` passes a report parameter (numbers are parsed; ``start``,
``end`` and ``as_of`` take ``yyyyMMdd`` or ISO dates).  With ``--output`` the
result is written as Parquet (replacing earlier output); otherwise its first
rows are shown.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from tally.functions.time import parse_moment
from tally.plans import approx, coverage, loads, mining, net_sales, orders, quality, recommend, returns, sales, school
from tally.session import build_session

MODULES = (sales, coverage, school, quality, loads, approx, mining, orders, recommend, returns, net_sales)
MOMENTS = {"start", "end", "as_of"}


def reports() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def _value(name: str, text: str):
    if name in MOMENTS:
        return parse_moment(text)
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0]
            print(f"{name:45s} {summary}")
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'python -m tally list'")
    params = {}
    for item in args.set:
        key, _, text = item.partition("=")
        params[key] = _value(key, text)
    spark = build_session(args.master, app_name=f"tally {args.report}")
    result = available[args.report](spark, args.tables, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
