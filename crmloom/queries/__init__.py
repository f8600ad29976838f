"""Named queries: ``query(spark, data_dir)`` reads the tables in a directory and returns a DataFrame.

Any additional parameters have defaults. Queries that write data take an ``output`` directory, and
default to temporary storage that lasts for the lifetime of the application.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a straightforward
DuckDB reference implementation using the default parameters. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
