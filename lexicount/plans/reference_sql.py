"""DuckDB SQL stating what some queries return, for checking the Spark plans.

Each ``sql/<query>.sql`` file is the final SELECT of one query; the shared
``sql/_*.sql`` files hold the common CTEs (usable keywords of list 1001,
distinct corpus lines, consuming counts by a recursive CTE, parsed stage
lines, distinct update messages).  The SQL runs over views named after the
tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("_keywords.sql", "_stage.sql", "_updates.sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name``: shared CTEs, then its SELECT."""
    ctes = ",\n".join(_strip_comments((SQL_DIR / f).read_text()).strip() for f in FRAGMENTS)
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    return f"WITH {ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
