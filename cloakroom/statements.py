"""DuckDB reference queries for validating job results on a single machine.

Each job's query is in a `.sql` file of the same name next to its source. Queries refer to the input
tables by name and may use the views defined in `operators/message_views.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_MESSAGE_VIEWS = Path(__file__).parent / "operators" / "message_views.sql"
_USES_MESSAGE_VIEWS = re.compile(r"\b(decoded|checked|accepted|keyed)_messages\b")


def statement_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def sql_for(job: Callable) -> str:
    """Return a self-contained query that reproduces the job's result with default parameters."""
    statement = statement_path(job).read_text(encoding="utf-8")
    if not _USES_MESSAGE_VIEWS.search(statement):
        return statement
    return f"{_MESSAGE_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
