"""Reference SQL (DuckDB dialect) stating what the jobs return, used to cross-check them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement over the raw tables registered as views under their names."""
    prelude = (SQL_DIR / "_clean_sales.sql").read_text().rstrip()
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        body = f.read_text()
        out[f.stem] = body.replace("/*clean_sales*/", prelude)
    return out
