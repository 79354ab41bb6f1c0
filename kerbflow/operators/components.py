"""Connected components of a graph, by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). It takes a logarithmic number of iterations regardless of graph diameter, and each
iteration shrinks the graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.workspace import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``vertex``, given edges (``a``, ``b``).

    Each component is identified by one of its vertices.
    """
    labels_by_iteration = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        labels = _label_by_min_neighbour(edges, seed=len(labels_by_iteration))
        labels_by_iteration.append(labels)
        edges = _simplify_edges(
            _relabel_vertices(_relabel_vertices(edges, "a", labels), "b", labels)
        )

    components = edges.toDF("vertex", "component").limit(0)
    for labels in reversed(labels_by_iteration):
        components = _relabel_vertices(labels, "component", components)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then checkpoint to truncate the lineage."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    undirected = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_dataframe(undirected.distinct())


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with the minimum of itself and its neighbours, ordered by a seeded hash."""

    def rank_vertex(vertex_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), vertex_col).alias("rank"),
            F.col(vertex_col).alias("label"),
        )

    label = F.least(rank_vertex("a"), rank_vertex("b")).alias("first")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("vertex"), label)
    return endpoints.groupBy("vertex").agg(F.min("first")["label"].alias("component"))


def _relabel_vertices(df: DataFrame, vertex_col: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its label, if it has one."""
    joined = df.join(labels.toDF(vertex_col, "label"), vertex_col, "left")
    return joined.withColumn(vertex_col, F.coalesce("label", vertex_col)).select(
        *df.columns
    )
