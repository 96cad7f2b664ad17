"""Market basket analysis. A basket is one customer's purchases with the same timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from cartledger.operators.baskets import PAIR_KEYS, Baskets
from cartledger.operators.centrality import Graph, neighbour_counts, pagerank
from cartledger.operators.components import connected_components
from cartledger.operators.frequent import FrequentItemsets
from cartledger.operators.joins import lookup
from cartledger.session import materialize


def products_bought_together(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Find pairs in at least ``min_baskets`` baskets, with lift and confidence in each direction."""
    pairs = FrequentItemsets(baskets, min_baskets).pairs()
    count_ab = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return pairs.select(
        *PAIR_KEYS,
        count_ab,
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (
            count_ab.cast("double")
            * baskets.total()
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def frequent_product_sets(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Find bundle candidates: sets of two or more products in at least ``min_baskets`` baskets."""
    itemsets = FrequentItemsets(baskets, min_baskets).sets()
    return itemsets.select(
        sort_array("members").alias("product_ids"),
        size("members").alias("set_size"),
        "baskets",
    )


def product_affinity_groups(
    baskets: Baskets, min_baskets: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group products by connected component of the co-purchase graph.

    Two products have an edge if they share at least ``min_baskets`` baskets, making up at least
    ``min_percent`` of each product's baskets. A group's id is its smallest product id, and a
    product with no edges forms its own group.
    """
    products = baskets.product_counts()
    edges = FrequentItemsets(baskets, min_baskets, min_percent).pairs()
    members = connected_components(edges.select(*PAIR_KEYS).toDF("one", "other"))
    members = materialize(
        members.withColumnRenamed("node", "product_id"), "linked-products"
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return products.join(
        lookup(members, groups, "component"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def product_centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's co-purchase degree and its PageRank weighted by shared baskets."""
    pairs = materialize(baskets.small_pair_counts(), "co-purchases")
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (PAIR_KEYS, reversed(PAIR_KEYS))
    ]
    graph = Graph(
        edges=pairs.select(
            inline(array(*directed_edges)), col("baskets").alias("weight")
        ),
        cliques=None if baskets.large is None else baskets.large.toDF("clique", "node"),
    )
    scores = neighbour_counts(graph).join(pagerank(graph), "node")
    return scores.withColumnRenamed("node", "product_id")
