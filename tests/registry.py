"""Pairs each job in keystone.plans with its DuckDB SQL (a module constant named <JOB>_SQL)."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["games", "web", "activity", "experiments", "finance", "matches", "actors", "quality", "streams", "registry", "publishing", "significance"]


def jobs_with_sql() -> list[tuple[str, object, str]]:
    found = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"keystone.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    found.append((job, getattr(mod, job), getattr(mod, attr)))
    return found
