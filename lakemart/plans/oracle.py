"""DuckDB twins of the queries, used to test the Spark plans.

Each domain keeps its SQL in ``plans/<domain>/sql``: ``<query>.sql`` holds one query and
``_base.sql`` the common table expressions it builds on (the raw tables are views named
after the tables). A query file starting with ``SELECT`` is appended to its domain's base.
"""

from __future__ import annotations

from pathlib import Path

DOMAINS = ["legislature", "vehicles", "geography", "weather", "catalogue"]
_HERE = Path(__file__).parent


def domain_sql(domain: str) -> dict[str, str]:
    folder = _HERE / domain / "sql"
    if not folder.is_dir():
        return {}
    base_path = folder / "_base.sql"
    base = base_path.read_text().strip().rstrip(",") if base_path.exists() else ""
    out = {}
    for path in sorted(folder.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text().strip().rstrip(";")
        if base and body.upper().startswith("SELECT"):
            body = f"{base}\n{body}"
        elif base and body.upper().startswith(","):
            body = f"{base}\n{body}"
        out[path.stem] = body
    return out


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in DOMAINS:
        out.update(domain_sql(d))
    return out
