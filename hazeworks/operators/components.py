"""Connected components of a graph represented as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the iteration count is
logarithmic in component size, so long chains cost little more than short ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from hazeworks.operators.joins import with_group_totals
from hazeworks.sources.scratch import stage_to_parquet


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    high_to_low = struct(col("high").alias("node"), col("low").alias("other"))
    low_to_high = struct(col("low").alias("node"), col("high").alias("other"))
    return edges_df.select(inline(array(high_to_low, low_to_high)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges_df), ["node"], "other", least=F.min("other")
    )
    return neighbours_df.filter(col("other") > col("node")).select(
        col("other").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_totals(edges_df, ["high"], "low", least=F.min("low"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return neighbours_df.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        count("*").alias("degree"), F.min("other").alias("least")
    )
    return degrees_df.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def with_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add `component`, the smallest node id in each node's component, and `component_size`.

    `nodes_df` has one row per node, and `edges_df` has two node id columns, in either order.
    """
    src_col, dst_col = edges_df.columns
    canonical_edges_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    stars_df = stage_to_parquet(canonical_edges_df.distinct(), "edges")
    while not _is_star_forest(stars_df):
        stars_df = stage_to_parquet(
            _small_star(stage_to_parquet(_large_star(stars_df), "edges")), "edges"
        )

    roots_df = stars_df.select(col("low").alias("high"), "low").distinct()
    members_df = with_group_totals(
        stars_df.union(roots_df), ["low"], "high", size=count("*")
    )
    return nodes_df.join(
        members_df.withColumnRenamed("high", node_col), node_col, "left"
    ).select(
        *nodes_df.columns,
        coalesce("low", node_col).alias("component"),
        coalesce("size", lit(1)).alias("component_size"),
    )
