"""Plain SQL statements of what several jobs compute, for checking them.

Each ``sql/<job>.sql`` file states one job's result over the raw tables,
registered as views under their table names, in DuckDB's dialect. Shared
definitions (the registry dimension, current facts, the consolidation steps)
live in files starting with '_' and are spliced in where a statement names them
in braces, such as ``{stored}``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _part(name: str) -> str:
    return (_DIR / f"_{name}.sql").read_text().strip()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(job: str) -> str:
    """The SQL for ``job`` with shared definitions spliced in."""
    text = (_DIR / f"{job}.sql").read_text()
    for part in ("ledger", "stored", "facts", "growth", "states", "above", "profiles", "requests", "links"):
        marker = "{" + part + "}"
        while marker in text:
            text = text.replace(marker, _part(part))
    return text.strip()
