"""Reference SQL queries for validating job results against a second engine."""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_crosscheck_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query over the source tables, or None if it has none.

    Short queries are defined as a `<JOB NAME>_SQL` constant in the job's module. Longer ones are
    stored as `<job name>.sql` in the same directory.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if path.exists():
        return path.read_text(encoding="utf-8")
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
