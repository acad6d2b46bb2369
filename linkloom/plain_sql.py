"""Reference implementations of the jobs in DuckDB SQL, over views named after the catalog's tables.

Each query is stored in a ``sql`` directory next to its job. The queries favour readability over scalability, and the
tests validate job output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_terms(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared CTEs, such as ``listing`` and ``entity_documents``."""
    shared_ctes = (_PACKAGE_DIR / "plans/sql/_shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load a self-contained reference query for every job that has one, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/[a-z]*.sql"))
    return {
        path.stem: with_shared_terms(path.read_text(encoding="utf-8")) for path in paths
    }
