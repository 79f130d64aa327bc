"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
written for DuckDB over the stored tables registered as views under their
table names. The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job with a reference query."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
