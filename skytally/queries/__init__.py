"""Entry points for all jobs and reports, with the signature `query(spark, data_dir) -> DataFrame`.

Input tables are read from `data_dir`. Queries that write data also accept `lake_root`, which
defaults to a new lake under the session's `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skytally.queries import (
    etl,
    flights,
    headline,
    predictions,
    quality,
    storage,
    streams,
    traffic,
)


def get_queries_by_name(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public queries in `modules` by name. Defaults to all but the fixed-date queries."""
    default_modules = (
        etl,
        headline,
        storage,
        quality,
        flights,
        traffic,
        predictions,
        streams,
    )
    return {
        name: member
        for module in modules or default_modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
