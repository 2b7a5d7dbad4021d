"""Command line: run a cycle of the published tables, a report, or a streaming job over a folder of tables.

    python -m caisse cycle --tables DIR --root PUBLISHED_DIR --checkpoint-dir SHARED_DIR
    python -m caisse report country_month_slice --tables DIR --root PUBLISHED_DIR
    python -m caisse report monthly_sales --tables DIR --out OUT_DIR
    python -m caisse list

A cycle takes new messages into the tables under ``--root``, which reports on stored aggregates then read.
Without ``--root`` it rebuilds all tables in a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caisse.plans import cycle, reports, runs, streams, topic_reports
from caisse.session import build_session
from caisse.sources.tables import messages

MODULES = (reports, topic_reports, runs, streams)


def _jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caisse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    for name in ("cycle", "report"):
        p = sub.add_parser(name)
        if name == "report":
            p.add_argument("job", help="report or job name (see 'list')")
        p.add_argument("--tables", required=True, help="folder holding sale_messages, products, customers, ...")
        p.add_argument("--root", help="folder of the published tables")
        p.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
        p.add_argument("--out", help="write the result here as Parquet instead of printing it")
        p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, extra=extra)
    name = "scheduled_run" if args.command == "cycle" else args.job
    if name not in jobs:
        parser.error(f"unknown job {name!r}")
    if args.command == "cycle" and args.root:
        cycle.run_cycle(spark, messages(spark, args.tables), args.root)
        result = cycle.table_totals(spark, args.root)
    elif args.root:
        if "root" not in inspect.signature(jobs[name]).parameters:
            parser.error(f"{name} reads the topic, not published tables")
        result = jobs[name](spark, args.tables, root=args.root)
    else:
        result = jobs[name](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
