"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file is an independent statement of the report's
result over views named like the tables.  Tests run it on DuckDB and compare
it with the Spark report.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
