"""DuckDB statements of what the jobs compute, over the input tables
registered as views under their own names.  The test suite runs them as an
independent second implementation and compares results."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The SQL text computing the job called ``name``."""
    return (_HERE / f"{name}.sql").read_text()
