"""Load the reference DuckDB SQL definitions that tests use to verify query results.

Each definition is stored in `sql/<query name>.sql` next to the query's module. Definitions favour
obvious correctness over performance and may use the shared CTEs in `terms.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL statement, or None if it has no fixed expected result."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SELECT statement if it references any of them."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text("utf-8")
    if not any(
        name in statement
        for name in re.findall(r"^(\w+) .*AS \($", shared_ctes, re.MULTILINE)
    ):
        return statement
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
