"""Rendering the reference SQL kept beside each job.

Each job has a DuckDB query stating what it returns, written independently of
the Spark code, with ``$term``, ``$nc_term`` and ``$as_of`` standing for the
request. :func:`render` fills them in as SQL literals. The queries read the
relations as views named like the stored tables.
"""

from __future__ import annotations

from string import Template

from rollbook.sources.terms import Request


def _text(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("'", "''") + "'"


def render(template: str, request: Request = Request()) -> str:
    """The SQL with the request's parameters as literals."""
    as_of = request.as_of
    clock = "CAST(current_localtimestamp() AS TIMESTAMP)" if as_of is None else f"TIMESTAMP {_text(str(as_of))}"
    return Template(template).substitute(
        term=_text(request.term), nc_term=_text(request.nc_term), as_of=clock
    )


# fold(x): the code without trailing spaces, upper-cased.
def fold_sql(expr: str) -> str:
    return f"upper(rtrim({expr}))"


# Completed years between a timestamp and the clock, by 8-digit date arithmetic.
def age_sql(expr: str) -> str:
    return (
        "CAST((CAST(strftime($as_of, '%Y%m%d') AS INTEGER) - "
        f"CAST(strftime({expr}, '%Y%m%d') AS INTEGER)) // 10000 AS INTEGER)"
    )


# A CTE that DuckDB statements share: a "name AS (...)" fragment.

BOUNDS_CTE = """term_bounds AS (
  SELECT TERM_START_DATE AS lo, TERM_END_DATE AS hi FROM terms WHERE TERMS_ID = $term
)"""
