"""Reference SQL (DuckDB dialect) stating what each query returns.

Each statement lives in a ``sql/`` folder beside the code of its query and is
named after the query.  A statement may embed another one as a CTE body by
writing its name in braces, e.g. ``{processed_ticks}``.  The statements read
the input tables as views under their own names and are used to test the
Spark jobs against an independent implementation.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = [_ROOT / n / "sql" for n in ("operators", "plans", "sources", "streaming")]
_TOKEN = re.compile(r"\{([a-z_0-9]+)\}")


def _path(name: str) -> Path | None:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    return None


def available() -> list[str]:
    """Names of all queries that have a reference statement."""
    names = set()
    for folder in _FOLDERS:
        if folder.exists():
            names.update(p.stem for p in folder.glob("*.sql"))
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with embedded statements expanded."""
    path = _path(name)
    if path is None:
        raise KeyError(name)
    text = path.read_text()

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        return reference_sql(inner) if _path(inner) is not None else m.group(0)

    return _TOKEN.sub(expand, text)
