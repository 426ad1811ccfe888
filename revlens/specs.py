"""Plain-SQL statements of what some queries return.

Each `<query>.sql` beside the operator code states the query's result over the
stored tables (registered as views under their names, session time zone UTC)
in straightforward SQL, without the distributed plan. Tests run them in an
embedded SQL engine and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SPEC_DIR = Path(__file__).parent / "operators"


def query_sql() -> dict[str, str]:
    """Query name to its SQL statement."""
    return {p.stem: p.read_text() for p in sorted(SPEC_DIR.glob("*.sql"))}
