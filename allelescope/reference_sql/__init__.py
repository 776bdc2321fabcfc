"""Reference SQL (DuckDB dialect) stating what several queries return.

Each query's SQL is its own ``<query>.sql`` file, run against views named after
the input tables. A first line ``-- with: a, b`` names shared building blocks
(``cte_a.sql``, ``cte_b.sql``) that are placed in front as common table
expressions, in that order. Tests compare the Spark queries with these.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The complete SQL text of query ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    names = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    ctes = [f"{n} AS (\n{(HERE / f'cte_{n}.sql').read_text().strip()}\n)" for n in names]
    return "WITH " + ",\n".join(ctes) + "\n" + rest


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("cte_"))
