"""DuckDB statements that restate what each named query returns.

They read the dataset's tables as views named after them (``sale_records``,
``raw_lines``, ``object_inventory``, ``tier_prices``) and serve as an
independent check of the Spark queries.  Each statement lives in
``sql/<query>.sql``; the shared typed, enriched and valid sales are defined
once in ``sql/common.sql``.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("lakeledger.plans") / "sql"


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def query_names() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "common.sql")


def statement(name: str) -> str:
    """A complete DuckDB statement for the named query."""
    return f"WITH {_read('common')}\nSELECT * FROM (\n{_read(name)}\n) AS result"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in query_names()}
