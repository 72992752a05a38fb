"""Reference SQL of the analyses, one file per analysis.

Each ``<analysis>.sql`` states in plain SQL (DuckDB dialect, tables registered
as views under their own names) what the analysis of the same name returns.
They serve as independent checks of the Spark plans on small data.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all analyses with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
