"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from smeltery.llm.frames import (
    null_safe_join,
    settle,
    materialize_and_count,
    materialize_with_cleanup,
)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns `doc_id` and `component_id`, the smallest id in its component. Ids paired only with
    themselves or with null are omitted. The number of iterations is logarithmic in the length of
    the longest path. Each uses partial aggregations and joins that Spark can split, so no single
    task has to hold all the neighbours of a node.
    """
    return materialize_with_cleanup(
        pairs.sparkSession, lambda: _contract_graph(pairs), "components"
    )


def _contract_graph(pairs: DataFrame) -> DataFrame:
    edges = settle(_normalize_edges(pairs), "edges")
    while True:
        symmetric_edges = edges.toDF("doc_id", "other").union(
            edges.select("low", "high")
        )
        nodes = symmetric_edges.groupBy("doc_id").agg(
            least("doc_id", F.min("other")).alias("component_id"),
            count("*").alias("degree"),
        )
        # The graph has converged to a star forest once every node is a root or adjacent only to its root.
        nodes, num_unconverged = materialize_and_count(
            nodes, "nodes", "component_id < doc_id AND degree > 1"
        )
        if not num_unconverged:
            return nodes.drop("degree")
        large_star = null_safe_join(
            edges, nodes.withColumnRenamed("doc_id", "low"), ["low"]
        )
        large_star = large_star.select("high", "component_id").distinct()
        min_neighbours = large_star.groupBy("high").agg(
            F.min("component_id").alias("least")
        )
        small_star = null_safe_join(large_star, min_neighbours, ["high"])
        edges = settle(
            _normalize_edges(
                small_star.select(explode(array("high", "component_id")), "least")
            ),
            "edges",
        )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    return edges.filter("high > low").distinct()
