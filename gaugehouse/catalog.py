"""Look up jobs, tables and each job's reference SQL by name.

The reference SQL lives in a `sql` directory next to each job's module and defines the job's expected output. It
targets DuckDB, favours simplicity over scalability, and is used only in tests.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from gaugehouse import plans, streaming
from gaugehouse.schemas import TableSpec


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in `plans` and `streaming` whose first parameters are `(spark, data_dir)`."""
    jobs_by_name = {
        function.__name__: function
        for function in _discover_members(inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(jobs_by_name.items()))


def tables() -> dict[str, TableSpec]:
    """Return the spec of every table that a job reads or writes."""
    return {
        spec.name: spec
        for spec in _discover_members(lambda value: isinstance(value, TableSpec))
    }


def _discover_members(predicate: Callable[[object], bool]) -> Iterator:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield from filter(predicate, vars(import_module(module.name)).values())


def render_sql(name: str) -> str:
    """Render `name.sql` as a self-contained statement for the default as-of time.

    Each `{{other}}` placeholder expands to the statement in `other.sql`, wrapped in parentheses.
    """
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )


def load_equivalent_sql() -> dict[str, str]:
    """Return the reference SQL for each job whose full result can be reproduced exactly."""
    return {name: render_sql(name) for name in jobs() if name in _find_sql_files()}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
