"""Registry of named queries and their equivalent SQL.

A query is a public function taking (spark, data_dir) in one of the `queries` modules. If its result
can be expressed exactly in SQL, `sql/<name>.sql` next to that module holds a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hazeworks.plans.ingest import queries as ingest
from hazeworks.plans.maps import queries as maps
from hazeworks.plans.models import queries as models
from hazeworks.plans.refresh import queries as refresh
from hazeworks.plans.reports import queries as reports
from hazeworks.plans.sensors import queries as sensors
from hazeworks.plans.stations import queries as stations
from hazeworks.plans.summaries import queries as summaries
from hazeworks.plans.transform import queries as transform
from hazeworks.plans.trends import queries as trends
from hazeworks.plans.warehouse import queries as warehouse
from hazeworks.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    stations,
    transform,
    warehouse,
    refresh,
    reports,
    trends,
    sensors,
    maps,
    summaries,
    models,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

# `${name a b}` in a statement expands to plans/sql/<name>.sql, substituting a for $1 and b for $2.
_SQL_FRAGMENT_PATTERN = re.compile(r"\$\{([^${}]+)\}")
_SQL_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def get_equivalent_sql(query: Query) -> str | None:
    """Return the self-contained DuckDB SQL equivalent to a query, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        _expand_fragments(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _expand_fragments(statement: str) -> str:
    def render_fragment(match: re.Match) -> str:
        name, *args = match[1].split()
        fragment = (files("hazeworks.plans") / "sql" / f"{name}.sql").read_text("utf-8")
        fragment = _SQL_COMMENT_PATTERN.sub("", fragment)
        for position, arg in enumerate(args, start=1):
            fragment = fragment.replace(f"${position}", arg)
        return f"({_expand_fragments(fragment)})"

    return _SQL_FRAGMENT_PATTERN.sub(render_fragment, statement)
