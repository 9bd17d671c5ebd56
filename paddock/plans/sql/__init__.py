"""Reference SQL (DuckDB dialect) stating what some reports return.

Files may include another file's query with ``{{name}}`` and the start
timestamp rule with ``{{start:day,clock}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _start(day: str, clock: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({clock}, 1, 2), '[0-9]{{2}}') "
            f"AND regexp_full_match(substr({clock}, 4, 2), '[0-9]{{2}}') "
            f"THEN CAST({day} AS TIMESTAMP) + to_hours(CAST(substr({clock}, 1, 2) AS INTEGER)) "
            f"+ to_minutes(CAST(substr({clock}, 4, 2) AS INTEGER)) END")


def load_sql(name: str) -> str:
    """The SQL text of ``name``, with includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    text = re.sub(r"\{\{start:(\w+),(\w+)\}\}", lambda m: _start(m.group(1), m.group(2)), text)
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
