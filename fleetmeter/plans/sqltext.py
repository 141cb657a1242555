"""Reference SQL of the jobs, kept beside them as ``sql/<job>.sql``.

Each file states in plain SQL (DuckDB dialect) what its job returns at the
default anchor, over the input tables registered as views under their own
names. The tests run it on small tables and compare it with the Spark job.
Shared prefixes live in ``sql/_<name>.sql`` and are included with
``{{name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expanded(text: str) -> str:
    """``text`` with its includes filled in."""
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql_text("_" + m.group(1)).strip(), text)


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    return expanded((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
