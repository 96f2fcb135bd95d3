"""Cluster items that are transitively connected through shared links.

Links are the vertices of the graph, so even a link shared by a third of all items is a single
vertex with no extra cost. Components are found by randomised contraction (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). The expected number of iterations
is logarithmic in the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.operators.joins import join_lookup, with_group_aggregates
from storefeed.storage.scratch import materialize


def cluster_items(memberships_df: DataFrame, item_col: str, link_col: str) -> DataFrame:
    """Return the distinct (item, link) pairs, each with an opaque ``cluster`` ID.

    Links are strings; a null link connects nothing. ``is_first`` flags exactly one row per item.
    """
    vertex = F.unhex(F.sha2(F.concat(F.lit("link:"), link_col), 256))
    singleton_id = F.unhex(
        F.sha2(F.concat(F.lit("item:"), F.col(item_col).cast("string")), 256)
    )
    pairs_df = (
        memberships_df.select(item_col, link_col)
        .distinct()
        .withColumn("vertex", vertex)
    )
    pairs_df = materialize(
        with_group_aggregates(
            pairs_df, [item_col], link_col, {"home": (F.min, "vertex")}
        )
    )
    # Connect each of an item's links to its minimum vertex, which requires the fewest edges.
    edges_df = (
        pairs_df.filter("vertex != home")
        .selectExpr("home AS a", "vertex AS b")
        .distinct()
    )
    flagged_df = pairs_df.withColumn("is_first", F.expr("vertex <=> home"))
    return remap_vertices(
        flagged_df, "home", find_connected_components(edges_df)
    ).select(
        item_col,
        link_col,
        "is_first",
        F.coalesce("home", singleton_id).alias("cluster"),
    )


def remap_vertices(df: DataFrame, vertex_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its target in ``mapping_df``, if it has one."""
    joined_df = join_lookup(
        df, mapping_df.toDF(vertex_col, "_into"), vertex_col, "left"
    )
    return joined_df.withColumn(vertex_col, F.coalesce("_into", vertex_col)).select(
        *df.columns
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each vertex in the edge list (``a``, ``b``) to the representative vertex of its component."""
    mappings = []
    edges_df = materialize(edges_df)
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize(_merge_neighbours(edges_df, seed=len(mappings)))
        contracted_df = remap_vertices(
            remap_vertices(edges_df, "a", mapping_df), "b", mapping_df
        ).filter("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        mappings.append(mapping_df)
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = materialize(remap_vertices(mapping_df, "merged_into", labels_df))
    return labels_df


def _merge_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-ranked among itself and its neighbours, ranking by a seeded hash.

    The first iteration (seed 0) uses the natural vertex order. Edges often form stars around their
    minimum vertex, and these then collapse in a single step.
    """

    def with_rank(vertex_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), vertex_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(vertex_col).alias("vertex"))

    representative = F.min(F.least(with_rank("a"), with_rank("b")))["vertex"]
    symmetric_edges_df = edges_df.union(edges_df.select("b", "a"))
    return symmetric_edges_df.groupBy(F.col("a").alias("vertex")).agg(
        representative.alias("merged_into")
    )
