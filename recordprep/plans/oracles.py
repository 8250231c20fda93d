"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<job>.sql`` file beside this module is one SELECT over views named
after the register tables.  Run instants are the jobs' default
(2026-07-01T00:00:00Z) and versions the default job version.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every SQL file shipped with the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
