"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotelake.operators.skew import max_group_rows, salted_join
from quotelake.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Root nodes have no output row of their own.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    directed_edges = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    while True:
        directed_edges = materialize(directed_edges, "links")
        unconverged, max_degree = _degree_stats(directed_edges)
        if not unconverged:
            return directed_edges
        use_salting = max_degree > max_group_rows(edges.sparkSession)
        directed_edges = _small_star(
            _large_star(directed_edges, use_salting), use_salting
        )


def _degree_stats(edges: DataFrame) -> Row:
    """Return whether any node pointing to a root has other edges, and the maximum node degree."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, pointing)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(pointing) AS pointing"), F.expr("count(*) AS n")
    )
    return degrees.selectExpr("any(pointing AND n > 1)", "max(n)").first()


def _with_min_root(edges: DataFrame, endpoint: str, use_salting: bool) -> DataFrame:
    """Add ``lowest``, the minimum root that each edge's ``endpoint`` points to, or null if none."""
    min_roots = edges.groupBy(F.col("node").alias(endpoint)).agg(
        F.min("root").alias("lowest")
    )
    if use_salting:
        return salted_join(edges, min_roots, [endpoint], ["node", "root"], "left")
    return edges.join(min_roots, endpoint, "left")


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if there is one."""
    return _with_min_root(edges, "root", use_salting).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Point each node, and all of its other roots, to its smallest root."""
    joined = _with_min_root(edges, "node", use_salting)
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
