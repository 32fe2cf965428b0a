"""DuckDB statements that state what some queries return, over the raw tables
registered as views under their own names.  Tests compare the Spark jobs with
them.  A statement may embed another one as a subquery, written ``{name}``."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def statements() -> dict[str, str]:
    raw = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                raw[f[:-4]] = fh.read()
    # A statement may embed another as a subquery, written {name}.
    out = {}
    for name, sql in raw.items():
        # Embedded statements may embed others; expand until nothing changes.
        for _ in range(len(raw)):
            before = sql
            for other, body in raw.items():
                sql = sql.replace("{" + other + "}", body.strip().rstrip(";"))
            if sql == before:
                break
        out[name] = sql
    return out
