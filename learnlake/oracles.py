"""Reference SQL for DuckDB that states what a query returns.

Each ``<query>.sql`` file lives beside the module that implements the query
and reads views named like the tables.  Tests run both sides and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


ORACLES = load()
