"""Query functions of the library by name: every (spark, folder) function of the plan modules."""

from __future__ import annotations

import inspect

from cargostat.plans import change_log, freight, lineage, order_rules, order_staging, reports, service_rules
from cargostat.streaming import history_stream

MODULES = [change_log, freight, lineage, order_rules, order_staging, reports, service_rules, history_stream]


def query_functions() -> dict:
    out = {}
    for m in MODULES:
        for name, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ == m.__name__ and not name.startswith("_") and \
                    list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]:
                out[name] = f
    return out
