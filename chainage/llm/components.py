"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from chainage.functions.expressions import aliased_columns
from chainage.llm.runtime import store
from chainage.operators.skew import skew_join


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in ``edges_df`` with its ``component``, the smallest node reachable from it.

    Edges are rewritten until every component is a star centred on its smallest node, which takes a
    logarithmic number of iterations. Neighbours are aggregated rather than collected into lists, so node
    degree is unbounded. ``edges_df`` is scanned several times, and self-loops are ignored.
    """
    edges = edges_df.select(
        *aliased_columns(
            high=f"greatest({src_col}, {dst_col})", low=f"least({src_col}, {dst_col})"
        )
    ).filter("high > low")
    while True:
        nodes = store(
            edges.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(*aliased_columns(component="min(low)", degree="count(*)")),
            "nodes",
        )
        if nodes.filter("component < node AND degree > 1").isEmpty():
            return nodes.drop("degree")
        edges = store(_small_star(_large_star(edges, nodes), sized_by=edges), "edges")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = nodes.selectExpr("node AS low", "component")
    return skew_join(edges, min_neighbours, ["low"], spread_by=["high"]).selectExpr(
        "high", "component AS low"
    )


def _small_star(edges: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
    return (
        skew_join(edges, min_neighbours, ["high"], spread_by=["low"], sized_by=sized_by)
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
