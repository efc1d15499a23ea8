"""Load the reference SQL stored alongside the queries, in each package's `sql` folder.

Each statement defines a query's expected result in straightforward DuckDB SQL over the input
tables. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_for(query: Callable) -> str:
    """Return a query's reference SQL. Raises FileNotFoundError if it has no SQL equivalent."""
    package_dir = Path(inspect.getfile(query)).parent
    return (package_dir / "sql" / f"{query.__name__}.sql").read_text(encoding="utf-8")
