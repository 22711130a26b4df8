"""DuckDB reference SQL for queries whose result plain SQL can state, keyed by query name.

Each statement lives in ``plans/sql/<query>.sql`` beside the plans and reads the input tables as views
named after them. Tests run a query and its SQL over the same folder and compare the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "sql")


def load() -> dict[str, str]:
    out = {}
    if not os.path.isdir(SQL_DIR):
        return out
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


ORACLE_SQL = load()
