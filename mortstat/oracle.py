"""Reference SQL of the queries, as DuckDB text over views named like the relations.

Each ``.sql`` file beside a job states in plain SQL what that job returns; the
test suite runs it in DuckDB and compares it with the Spark result. Files whose
name starts with ``_`` are shared fragments (common table expressions),
included where a query writes ``@name``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    path = next(_HERE.rglob(f"_{name}.sql"))
    return "\n".join(line for line in path.read_text(encoding="utf-8").splitlines() if not line.startswith("--"))


def load_sql(name: str) -> str:
    """The SQL text of ``<package>/**/<name>.sql``, with its fragments inlined."""
    path = next(_HERE.rglob(f"{name}.sql"))
    text = path.read_text(encoding="utf-8")
    return re.sub(r"@([a-z_]+)", lambda m: _fragment(m.group(1)), text)


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.rglob("*.sql") if not p.stem.startswith("_"))
