"""Plain-SQL restatements of the queries, kept beside their Spark code as ``<name>.sql``.

Each file is the final part of a query over the raw tables (views named after the
tables).  Unless it starts with ``-- standalone`` it is appended to the shared
``order_facts.sql`` prelude, which restates the cleaning, rollups, signals and both
models as common table expressions.  The SQL is written in the DuckDB dialect and
serves as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Folders holding query SQL: the batch queries here, the streaming results beside them.
_FOLDERS = (_HERE, _HERE.parent / "streaming")
PRELUDE = "order_facts"


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    body = _file(name).read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    return (_HERE / f"{PRELUDE}.sql").read_text() + "\n" + body
