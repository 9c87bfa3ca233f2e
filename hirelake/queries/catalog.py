"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries import (
    bronze,
    dashboard,
    estimates,
    extraction,
    gold,
    lifecycle,
    market,
    models,
    pay,
    silver,
    skills,
    streams,
)

_CORE_MODULES = (bronze, silver, extraction, gold, dashboard)
_ANALYSIS_MODULES = (lifecycle, skills, pay, market, streams, estimates, models)


class Query(NamedTuple):
    """A query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        run,
        inspect.getdoc(run).splitlines()[0],
        vars(module).get(f"{name.upper()}_SQL"),
    )
    for module in (*_CORE_MODULES, *_ANALYSIS_MODULES)
    for name, run in vars(module).items()
    if inspect.isfunction(run)
    and run.__module__ == module.__name__
    and not name.startswith("_")
}
