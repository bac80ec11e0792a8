"""Marts, derived analytics, KPIs, quality checks and whole reporting runs.

Next to the code of several queries sits a ``<query>.sql`` file: an
independent statement of the same result in plain SQL over the source tables
(DuckDB dialect), used by the test suite to check the Spark jobs.  The token
``$T`` stands for the as-of date, and ``$<name>`` for the statement of the
query ``name`` as a subquery, so a derived result is stated over its mart.
"""

from __future__ import annotations

import datetime as _dt
import os
import re

_HERE = os.path.dirname(__file__)


def check_sql_names() -> list[str]:
    """Names of the queries that have a checking SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def check_sql(name: str, as_of) -> str:
    """The checking SQL of a query, with the as-of date filled in."""
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = re.sub(r"\$([a-z][a-z0-9_]*)", lambda m: f"({check_sql(m.group(1), as_of)})", text)
    return text.replace("$T", f"DATE '{as_of}'")
