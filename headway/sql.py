"""Reference SQL for the queries that plain SQL can state.

Each ``headway/<package>/sql/<query>.sql`` file (beside the job's own code) computes the same result as the Spark job of
that name, written independently as one DuckDB statement over the stored tables
(registered as views under their table names). Tests run both and compare.

A statement may use another query's result as a subquery by naming it in double braces,
``{{silver_positions}}``; the name is replaced by that statement in parentheses.
Files whose names begin with an underscore hold parts that several statements use.
"""

from __future__ import annotations

import re
from importlib import resources


PACKAGES = ("headway.plans", "headway.streaming")


def _texts() -> dict[str, str]:
    folders = [resources.files(package).joinpath("sql") for package in PACKAGES]
    files = [f for folder in folders for f in sorted(folder.iterdir(), key=lambda e: e.name) if f.name.endswith(".sql")]
    return {f.name[: -len(".sql")]: f.read_text(encoding="utf-8") for f in files}


def statement(name: str) -> str:
    """One statement, or a part that statements share, with the parts it names filled in."""
    return _expand(name, _texts(), ())


def _load() -> dict[str, str]:
    texts = _texts()
    return {name: _expand(name, texts, ()) for name in texts if not name.startswith("_")}


def _expand(name: str, texts: dict[str, str], seen: tuple[str, ...]) -> str:
    if name in seen:
        raise ValueError(f"SQL statements use each other in a cycle: {' -> '.join(seen + (name,))}")

    def sub(m: re.Match) -> str:
        return "(\n" + _expand(m.group(1), texts, seen + (name,)) + "\n)"

    return re.sub(r"\{\{(\w+)\}\}", sub, texts[name])


ORACLE_SQL: dict[str, str] = _load()
