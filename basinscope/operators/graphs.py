"""Find ancestors and connected components in a number of iterations logarithmic in the graph depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.operators.skew import salted_join
from basinscope.sources.scratch import materialize


def ancestors(catalog: DataFrame) -> DataFrame:
    """Return every `ancestor_id` of each catalogued series with its `depth` (1 for the parent).

    Traversal stops at a null or uncatalogued parent or at an already visited series, so cycles terminate.
    Each iteration doubles the maximum depth by appending the path of a series' farthest known ancestor.
    """
    parent_edges = catalog.filter("parent_id <> series_id").select(
        "series_id", "parent_id"
    )
    valid_edges = salted_join(
        parent_edges,
        catalog.selectExpr("series_id AS parent_id"),
        ["parent_id"],
        "series_id",
    )
    paths = materialize(
        valid_edges.select("series_id", F.array("parent_id").alias("path")), "ancestors"
    )
    max_depth = 1
    extended_path = F.array_remove(
        F.coalesce(F.array_union("path", "onward"), "path"), F.col("series_id")
    )
    while not paths.filter(F.size("path") == max_depth).isEmpty():
        path_ends = paths.withColumn("via", F.element_at("path", -1))
        joined = salted_join(
            path_ends,
            paths.selectExpr("series_id AS via", "path AS onward"),
            ["via"],
            "series_id",
            "left",
        )
        paths = materialize(
            joined.select("series_id", extended_path.alias("path")), "ancestors"
        )
        max_depth = max_depth * 2
    exploded_paths = paths.select(
        "series_id", F.posexplode("path").alias("passed", "ancestor_id")
    )
    return exploded_paths.select(
        "series_id", "ancestor_id", (F.col("passed") + 1).alias("depth")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest node in its component, given edges (`high`, `low`) with high > low.

    The lowest node itself has no output row. Uses the alternating large-star and small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbour, if it has a lower one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = salted_join(edges, _get_min_neighbours(edges), ["high"], "low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to a single root or is a root with only incoming edges."""
    node_labels = edges.unionByName(edges.selectExpr("low AS high", "low"))
    return (
        node_labels.groupBy("high")
        .agg((F.min("low") < F.max("low")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
