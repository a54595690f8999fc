"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., *Connected Components in MapReduce and Beyond* (SoCC 2014). The number of steps
is logarithmic in component size, and the number of edges never grows. Neighbours are reduced with a
min aggregation, so a high-degree node's adjacency list is never collected in one task.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.scratch import materialize_table


def connected_members(
    memberships: DataFrame, member_column: str, group_column: str
) -> DataFrame:
    """Map each member to ``component``, the smallest member reachable through shared groups.

    The smallest member of each component is omitted from the output.
    """
    min_members = memberships.groupBy(group_column).agg(
        F.min(member_column).alias("low")
    )
    star_edges = lookup(memberships, min_members, group_column).select(
        F.col(member_column).alias("high"), "low"
    )
    edges = materialize_table(
        star_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    return connected_nodes(edges).withColumnRenamed("node", member_column)


def connected_nodes(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given materialised edges from ``high`` to ``low``.

    Each component is identified by its smallest node, which is omitted from the output.
    """
    small_star_changed = large_star_changed = True
    while small_star_changed:
        edges, large_star_changed = _check_convergence(_large_star(edges))
        edges, small_star_changed = _check_convergence(_small_star(edges))
    # Each node now has a single lower neighbour, so large-star steps alone can flatten the trees.
    while large_star_changed:
        edges, large_star_changed = _check_convergence(_large_star(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    return lookup(edges, _min_neighbours(edges, "low"), "low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    is_changed = F.col("low") != F.col("least")
    return lookup(edges, _min_neighbours(edges, "high"), "high").select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_changed.alias("moved"),
    )


def _check_convergence(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return a step's deduplicated, materialised edges and whether any edge changed."""
    observation = Observation()
    deduplicated = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    observed_edges = deduplicated.observe(
        observation, F.count_if("moved").alias("moved")
    )
    return materialize_table(observed_edges.drop("moved")), observation.get["moved"] > 0
