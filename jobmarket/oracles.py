"""DuckDB SQL stating what each query returns, used to test the Spark queries.

The SQL files in ``jobmarket/sql`` are a second, independent formulation of the
queries (RE2 regexes with spelled-out word edges, window-function paging walk,
JSON path extraction).  They run over views named like the input tables:
``raw_jobs``, ``search_pages``, ``collection_runs``.  Tests compare every query
with its statement here.  Queries whose result is an estimate (the ``approx_*``
family) have no entry; their tests check the error bound against exact counts.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
ACCEPTED_PAGES_CTE = sql_text("accepted_pages_cte")
FLATTEN_POSTINGS_CTE = sql_text("flatten_postings_cte")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def over_pages(body: str) -> str:
    """``body`` over the paging CTEs (``one_page``, ``walk``, ``accepted``, ``flat``, ``firsts``, ``collected``)."""
    ctes = _strip_comments(ACCEPTED_PAGES_CTE).rstrip() + ",\n" + _strip_comments(FLATTEN_POSTINGS_CTE)
    if body.lstrip().startswith(","):
        return f"WITH {ctes}{body}"
    return f"WITH {ctes} SELECT * FROM ({body})"


_ON_JOBS = {
}

_ON_RAW = [
]

_ON_PAGES = [
]

ORACLE_SQL: dict[str, str] = {}
ORACLE_SQL.update({name: sql_text(name) for name in _ON_RAW})
ORACLE_SQL.update({name: over_pages(sql_text(name)) for name in _ON_PAGES})
