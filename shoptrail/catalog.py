"""Registry of named queries over a data directory, and their reference SQL.

A query is a function of ``(spark, data_dir)``. If its result can be expressed exactly in SQL, a
``.sql`` file next to its module holds a DuckDB reference query, and the tests compare the two.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schema import HIT_FIELDS

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("shoptrail.plans", "shoptrail.streaming")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_FIELD_TEMPLATE_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)


@dataclass(frozen=True)
class Query:
    """A runnable query and the name of its reference SQL file, if it has one."""

    run: QueryFunction
    sql_name: str | None

    @property
    def purpose(self) -> str:
        return self.run.__doc__.splitlines()[0]


_query_registry: dict[str, Query] = {}


def query(sql: str | None = None) -> Callable[[QueryFunction], QueryFunction]:
    """Register the decorated function in the catalog under its own name."""

    def register(function: QueryFunction) -> QueryFunction:
        _query_registry[function.__name__] = Query(function, sql)
        return function

    return register


def get_all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its macros into a runnable statement."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Expand the two kinds of macro used in the SQL files.

    ``${other}`` includes the statement in ``other.sql``. ``<<text>>`` repeats the text for each
    hit field, separated by commas, substituting ``{name}``, ``{wire_name}`` and ``{type}``.
    """
    statement = _FIELD_TEMPLATE_PATTERN.sub(_repeat_for_fields, statement)
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), statement)


def _repeat_for_fields(match: re.Match) -> str:
    return ", ".join(
        match[1]
        .replace("{name}", field.name)
        .replace("{wire_name}", field.wire_name)
        .replace("{type}", field.type.simpleString())
        for field in HIT_FIELDS
    )
