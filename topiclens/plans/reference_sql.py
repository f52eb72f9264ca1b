"""DuckDB SQL stating what each exactly-defined query returns.

One ``.sql`` file per query, beside the query code in ``plans/sql``.  Each
reads the corpus tables as views named ``wlp_tokens``, ``source_lines``,
``text_lines``, ``stop_lemmas`` and ``press_lines``; the tests compare the
Spark query with it row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
