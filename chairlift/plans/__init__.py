"""Jobs over the raw tables, and reference SQL that states what some of them return.

Each ``<name>.sql`` file beside the jobs is a DuckDB query over the raw tables
(registered as views under their table names). A first line
``-- needs: a, b`` names CTE fragments (``a.sql``, ``b.sql``) it builds on.
The SQL is used by the tests as an independent statement of the result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def reference_sql(name: str) -> str:
    """Full DuckDB SQL for a query, with its CTE fragments in front."""
    text = (_HERE / f"{name}.sql").read_text()
    fragments = [(_HERE / f"{n}.sql").read_text().strip() for n in _needs(text)]
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- needs:"))
    if not fragments:
        return body
    return "WITH " + ",\n".join(fragments) + "\n" + body


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL (fragments excluded)."""
    fragments = {"silver_tables", "gold_tables", "scored_features", "upserted_silver"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in fragments)
