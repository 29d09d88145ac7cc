"""SQL statements that state what some jobs return, in DuckDB's dialect, over tables
registered under their own names.  The tests run them against the same tables and
compare results with the Spark jobs."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def load_sql(name: str) -> str:
    """The statement in `<name>.sql`, with `{block}` placeholders replaced by other files."""
    text = (_HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: load_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
