"""Multi-source breadth-first search."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from cohortlake.operators.relational.partners import SaltedJoinSide
from cohortlake.sources.bucketed import BucketedTable

_VISIT_KEY = ["origin", "node"]


def follow_edges(frontier_df: DataFrame, edges: SaltedJoinSide) -> DataFrame:
    """Advance each ``origin`` one hop along ``edges``, from ``node`` to every ``next_node``."""
    return edges.joined_to(frontier_df).selectExpr("origin", "next_node AS node")


def find_reachable_nodes(
    seeds_df: DataFrame,
    expand_frontier: Callable[[DataFrame], DataFrame],
    max_depth: int | None = None,
) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, with its minimum ``depth``.

    ``seeds_df`` holds the origins' nodes at depth 0, and ``expand_frontier`` maps such rows to
    their neighbours. Without ``max_depth`` the search ends when a level finds no new nodes.

    Each level is appended to a table in the shared checkpoint directory, so losing an executor
    recomputes at most one level. The table is bucketed by origin and node: only a level's
    candidates are shuffled, and neither a high-fan-out origin nor a high-degree node causes skew.
    """
    if max_depth is not None and max_depth < 0:
        raise ValueError("max_depth must not be negative")
    with BucketedTable(seeds_df.sparkSession, _VISIT_KEY, "depth") as visited:
        # Struct equality is null-safe, so visited nodes are also matched for a null origin.
        level_df = visited.dealt(
            seeds_df.selectExpr("struct(origin) AS origin", "node")
        ).distinct()
        for depth in count():
            if visited.append(level_df, depth) == 0 or depth == max_depth:
                break
            frontier_df = visited.read().filter(col("depth") == depth).drop("depth")
            level_df = filter_unvisited(expand_frontier(frontier_df), visited)
        return visited.files().select("origin.origin", "node", "depth")


def filter_unvisited(candidates_df: DataFrame, visited: BucketedTable) -> DataFrame:
    """Return the distinct unvisited candidates, using a single shuffle of the candidates only."""
    # Spark would push an anti join below that shuffle, and then need a second one.
    joined_df = visited.dealt(candidates_df).join(
        visited.read().hint("merge"), _VISIT_KEY, "left"
    )
    return joined_df.filter(isnull("depth")).select(*_VISIT_KEY).distinct()
