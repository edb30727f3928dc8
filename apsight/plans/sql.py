"""Reference SQL for the jobs, kept beside them as ``<job>.sql`` files.

The statements run in DuckDB over the raw tables registered as views under
their own names and state independently what each job returns; the test
suite compares every job with its statement.  ``{name}`` inside a statement
stands for the statement of ``name.sql`` (shared parts such as the
georeferenced rows), substituted recursively.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PART = re.compile(r"\{([a-z_0-9]+)\}")
# Shared parts that are not jobs of their own.
PARTS = ("georeferenced_rows", "vendored_rows", "block_edges")


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``, with shared parts filled in."""
    text = (_HERE / f"{name}.sql").read_text()

    def fill(match: re.Match) -> str:
        part = _HERE / f"{match.group(1)}.sql"
        return reference_sql(match.group(1)) if part.exists() else match.group(0)

    return _PART.sub(fill, text)


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in PARTS)
