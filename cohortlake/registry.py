"""Registry of named plans and their reference SQL queries."""

import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from cohortlake import streaming
from cohortlake.plans import (
    analytics,
    contracts,
    gold,
    ingestion,
    lineage,
    privacy,
    publishing,
    quality,
    silver,
    validation,
)

Plan = Callable[..., DataFrame]

AREAS = (
    ingestion,
    contracts,
    validation,
    silver,
    gold,
    analytics,
    quality,
    lineage,
    privacy,
    publishing,
    streaming,
)


def plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {name: getattr(area, name) for area in AREAS for name in area.__all__}


def has_sql(name: str) -> bool:
    """Return whether a plan has a reference SQL query."""
    return name in _sql_files()


def result_sql(name: str) -> str:
    """Return the DuckDB query that computes all or part of a plan's result from the input tables.

    In the ``.sql`` files, ``${other}`` is a placeholder for the query with that name.
    """
    return expand_sql(_sql_files()[name].read_text("utf-8"))


def expand_sql(template: str) -> str:
    """Replace each ``${name}`` placeholder with the named query as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{result_sql(match[1])})", template)


@cache
def _sql_files() -> dict[str, Traversable]:
    entries = (entry for area in AREAS for entry in resources.files(area).iterdir())
    return {e.name.removesuffix(".sql"): e for e in entries if e.name.endswith(".sql")}
