"""DuckDB statements of what each job returns, used to test the jobs.

Each query's SQL lives in ``ridelake/plans/sql/<name>.sql``. Shared layers (bronze
and silver of each feed) are common table expressions in
``ridelake/plans/sql/layers/``; a query file names the layers it uses in a first
line ``-- uses: a, b`` and they are prepended in that order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def _layer(name: str) -> str:
    return (SQL_DIR / "layers" / f"{name}.sql").read_text().strip().rstrip(";")


def assemble(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    ctes = ",\n".join(f"{n} AS (\n{_layer(n)}\n)" for n in names)
    body = "\n".join(text.splitlines()[1:])
    return f"WITH {ctes}\n{body}"


def sql_statement(name: str) -> str:
    return assemble((SQL_DIR / f"{name}.sql").read_text())


def sql_statements() -> dict[str, str]:
    return {p.stem: sql_statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
