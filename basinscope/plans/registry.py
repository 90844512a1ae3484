"""Query discovery for the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basinscope.plans import (
    audits,
    intake,
    models,
    prices,
    production,
    reports,
    revisions,
    scorecards,
    shares,
    steps,
    streams,
    swings,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    reports,
    intake,
    scorecards,
    prices,
    swings,
    production,
    shares,
    revisions,
    audits,
    streams,
    models,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
