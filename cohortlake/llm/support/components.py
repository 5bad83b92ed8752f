"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from cohortlake.llm.support.workspace import Workspace
from cohortlake.operators.relational.joins import lookup_join


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given id pairs, map each ``node`` to its ``root``, the smallest id in its component.

    Root nodes have no row of their own. Neighbourhoods are aggregated and joined but never
    collected into lists, so a high-degree node does not overload a single task. Long chains
    converge in a logarithmic number of iterations.
    """
    edges_df = pairs_df.toDF("node", "root")
    while True:
        edges_df = workspace.store(_small_star(_large_star(edges_df)))
        if _is_forest_of_stars(edges_df):
            return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, node)"
    )
    min_neighbour_df = symmetric_df.groupBy("centre").agg(F.min("node").alias("least"))
    larger_neighbours_df = lookup_join(
        symmetric_df.filter("node > centre"), min_neighbour_df, ["centre"]
    )
    return larger_neighbours_df.selectExpr("node", "least(least, centre) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = lookup_join(edges_df, min_neighbour_df, ["node"])
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_leaf)"
    )
    violations_df = endpoints_df.groupBy("id").agg(
        expr("any(is_leaf) AND count(*) > 1").alias("fault")
    )
    return not violations_df.agg(bool_or("fault")).first()[0]
