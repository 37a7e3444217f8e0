"""Reference SQL for the batch jobs, used to test them against DuckDB.

Each ``sql/<name>.sql`` states in plain SQL over the raw tables (registered
as views under their table names) what the job ``<name>`` returns.  A file
may include another as ``{{other}}``; the include becomes a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files("tasktrail.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tasktrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every include expanded."""
    def expand(text: str, stack: tuple[str, ...]) -> str:
        def sub(m: re.Match) -> str:
            inner = m.group(1)
            if inner in stack:
                raise ValueError(f"include cycle through {inner}")
            return expand(_strip(_raw(inner)), stack + (inner,))
        return _INCLUDE.sub(sub, text)
    return expand(_strip(_raw(name)), (name,))


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
