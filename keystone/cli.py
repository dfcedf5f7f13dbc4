"""Run one named job over a folder of raw tables and store or show its result.

    python -m keystone list
    python -m keystone run engagement_time --data /data/raw --out /data/marts/engagement_time
    python -m keystone explain engagement_time --data /data/raw
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from keystone.plans import accounts, actors, activity, experiments, finance, games, matches, publishing, quality, registry, significance, streams, web
from keystone.session import get_session

MODULES = [games, web, accounts, activity, experiments, significance, finance, matches, actors, registry, quality, publishing, streams]
# Helpers in the plan modules that also take (spark, data_dir) but are building blocks, not reports.
BUILDING_BLOCKS = {"box_scores", "events_once", "devices_once", "subscriptions_once", "expenses_once",
                   "films_once", "user_events", "user_sessions", "bucketed_tables", "load_bucketed_tables",
                   "counted_sessions"}


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules: functions of (spark, data_dir) whose other
    parameters all have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in BUILDING_BLOCKS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keystone")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    run.add_argument("--master", default=None)
    explain = sub.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("job")
    explain.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    explain.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = get_session(args.master, f"keystone-{args.job}")
    result = available[args.job](spark, args.data)
    if args.command == "explain":
        result.explain("formatted")
        return
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
