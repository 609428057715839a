"""DuckDB statements that restate each query, keyed by query name.

Each statement runs over views named after the raw inputs and is built from
the shared star-schema definitions plus the query's own statement, which
lives beside the query's Spark code.  They serve as independent checks:
the same rules written a second time in another engine's SQL.
"""

from __future__ import annotations

from greenmarket.operators import (
    demand_sql,
    insights_sql,
    margins_sql,
    pareto_sql,
    quality_sql,
    reports_sql,
    returns_sql,
    segmentation_sql,
)
from greenmarket.plans import jobs_sql
from greenmarket.sources import raw_sql
from greenmarket.streaming import jobs_sql as streaming_sql

_MODULES = (raw_sql, reports_sql, margins_sql, returns_sql, pareto_sql, demand_sql, quality_sql, segmentation_sql,
            insights_sql, jobs_sql, streaming_sql)


def query_statements() -> dict[str, str]:
    """The per-query statements (bodies over the star-schema names)."""
    out = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
