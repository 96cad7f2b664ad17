"""Frequent itemset mining with exact support counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartledger.operators.baskets import (
    PAIR_KEYS,
    Baskets,
    explode_product_pairs,
    with_pair_values,
)
from cartledger.operators.joins import lookup, salted_join, prevent_broadcast
from cartledger.session import materialize


class FrequentItemsets:
    """Mine itemsets with a support count of at least ``min_baskets``.

    Pairs must also reach ``min_percent`` confidence in both directions. Before pairs are generated,
    infrequent products are pruned and identical baskets are deduplicated into one row, with their
    count in ``alike``. Neither step changes the support counts.
    """

    def __init__(self, baskets: Baskets, min_baskets: int, min_percent: int = 0):
        self._min_baskets = min_baskets
        self._min_percent = min_percent
        counts = baskets.product_counts().filter(col("baskets") >= min_baskets)
        self.products = materialize(counts, "frequent-products")
        self._small = _deduplicate_small_baskets(baskets.small, self.products)
        self._large = (
            None
            if baskets.large is None
            else _deduplicate_large_baskets(baskets.large, self.products)
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs with support counts ``baskets``, ``baskets_a`` and ``baskets_b``."""
        pairs = (
            self._in_small().groupBy(*PAIR_KEYS).agg(F.sum("alike").alias("baskets"))
        )
        if self._large is not None:
            pairs = materialize(pairs, "small-pairs")
            large_pairs = self._in_large(pairs).select(*PAIR_KEYS, "alike")
            pairs = (
                pairs.union(large_pairs)
                .groupBy(*PAIR_KEYS)
                .agg(F.sum("baskets").alias("baskets"))
            )
        support = col("baskets")
        pairs = with_pair_values(
            pairs.filter(support >= self._min_baskets), self.products, "baskets"
        )
        return pairs.filter(
            self._is_enough(support, greatest("baskets_a", "baskets_b"))
        )

    def sets(self) -> DataFrame:
        """Return every frequent itemset of two or more ``members`` with its ``baskets`` count.

        Itemsets grow by one product per iteration. Each frontier row holds a frequent itemset, its
        candidate extensions (``rest``) and the number of baskets that share both (``alike``).
        """
        pairs = materialize(
            self.pairs().select(*PAIR_KEYS, "baskets"), "frequent-pairs"
        )
        itemsets = [pairs.select(array(*PAIR_KEYS).alias("members"), "baskets")]
        frontier = _extend_itemsets(self._anchored(pairs))
        while True:
            candidates = (
                _extend_itemsets(frontier)
                .groupBy("members", "rest")
                .agg(F.sum("alike").alias("alike"))
            )
            counts = candidates.groupBy("members").agg(F.sum("alike").alias("baskets"))
            frequent = counts.filter(col("baskets") >= self._min_baskets)
            frontier = materialize(
                lookup(prevent_broadcast(candidates), frequent, "members"),
                "frequent-sets",
            )
            itemsets.append(frontier.select("members", "baskets").distinct())
            if frontier.filter(size("rest") > 0).isEmpty():
                return reduce(DataFrame.union, itemsets)

    def _is_enough(self, support: Column, item_support: Column) -> Column:
        return (support >= self._min_baskets) & (
            support * 100 >= item_support * self._min_percent
        )

    def _may_be_frequent(self, support_a: Column, support_b: Column) -> Column:
        """Check whether a pair can be frequent, using the rarer item's support as an upper bound."""
        return self._is_enough(
            least(support_a, support_b), greatest(support_a, support_b)
        )

    def _in_small(self) -> DataFrame:
        item_a, item_b = map(col, PAIR_KEYS)
        pairs = explode_product_pairs(self._small).filter(
            self._may_be_frequent(item_a.baskets, item_b.baskets)
        )
        ids = (col(side).product_id.alias(side) for side in PAIR_KEYS)
        return pairs.select("basket", "alike", *ids)

    def _in_large(self, known_pairs: DataFrame) -> DataFrame:
        """Find candidate pairs in large baskets without a full self-join.

        A pair that is not in ``known_pairs`` must be frequent in large baskets alone, so only
        products with enough support there are self-joined. The remaining known pairs are looked
        up in the few large baskets that contain their rarer product.
        """
        is_frequent = self._is_enough(F.sum("alike"), F.max("baskets"))
        stats = struct(is_frequent.alias("is_regular"), count("*")).alias("spread")
        product_stats = self._large.groupBy("product_id").agg(stats)
        frequent_items = lookup(
            self._large, product_stats.filter("spread.is_regular"), "product_id", "semi"
        )
        frequent_items = frequent_items.select(
            "basket", "product_id", "baskets", "alike"
        )
        self_joined_pairs = salted_join(
            frequent_items.toDF("basket", "product_a", "baskets_a", "alike"),
            frequent_items.drop("alike").toDF("basket", "product_b", "baskets_b"),
            "basket",
        ).filter(
            (col("product_a") < col("product_b"))
            & self._may_be_frequent(col("baskets_a"), col("baskets_b"))
        )

        a_is_rarer = col("spread_a") <= col("spread_b")
        ordered = when(a_is_rarer, array(*PAIR_KEYS)).otherwise(
            array(*reversed(PAIR_KEYS))
        )
        matched_known_pairs = (
            with_pair_values(known_pairs, product_stats, "spread")
            .filter("NOT (spread_a.is_regular AND spread_b.is_regular)")
            .select(
                *PAIR_KEYS, ordered[0].alias("rarer"), ordered[1].alias("product_id")
            )
            .join(self._large.withColumnRenamed("product_id", "rarer"), "rarer")
            .join(self._large, ["basket", "product_id"], "semi")
        )
        columns = ("basket", "alike", *PAIR_KEYS)
        return self_joined_pairs.select(*columns).union(
            matched_known_pairs.select(*columns)
        )

    def _anchored(self, pairs: DataFrame) -> DataFrame:
        """Build the initial single-product itemsets with their candidate extensions per basket.

        Each pair is assigned to its lower-degree product. This limits a product's extensions to
        roughly the square root of the number of pairs, regardless of basket size.
        """
        endpoints = pairs.select(explode(array(*PAIR_KEYS)).alias("product_id"))
        pair_degrees = with_pair_values(
            pairs, endpoints.groupBy("product_id").count(), "count"
        )
        a_is_anchor = col("count_a") <= col("count_b")
        ordered = when(a_is_anchor, array(*PAIR_KEYS)).otherwise(
            array(*reversed(PAIR_KEYS))
        )
        oriented_pairs = pair_degrees.select(
            *PAIR_KEYS, ordered[0].alias("anchor"), ordered[1].alias("partner")
        )

        basket_pairs = self._in_small()
        if self._large is not None:
            basket_pairs = basket_pairs.union(self._in_large(pairs))
        return (
            lookup(prevent_broadcast(basket_pairs), oriented_pairs, PAIR_KEYS)
            .groupBy("basket", "alike", "anchor")
            .agg(sort_array(collect_list("partner")).alias("rest"))
            .filter(size("rest") > 1)
            .groupBy(array("anchor").alias("members"), "rest")
            .agg(F.sum("alike").alias("alike"))
        )


def _deduplicate_small_baskets(small: DataFrame, products: DataFrame) -> DataFrame:
    """Keep one ``basket`` per set of two or more frequent ``products``, counted in ``alike``."""
    items = small.filter(size("products") > 1).select("basket", explode("products"))
    sorted_items = sort_array(collect_list(struct("product_id", "baskets"))).alias(
        "products"
    )
    deduplicated = (
        lookup(items.toDF("basket", "product_id"), products, "product_id")
        .groupBy("basket")
        .agg(sorted_items)
        .filter(size("products") > 1)
        .groupBy("products")
        .agg(F.min("basket").alias("basket"), count("*").alias("alike"))
    )
    return materialize(deduplicated, "pooled-baskets")


def _deduplicate_large_baskets(large: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate large baskets by size and 128-bit hash, keeping a row per frequent product."""
    items = lookup(large, products, "product_id")
    hashes = (bit_xor(xxhash64(lit(seed), "product_id")) for seed in range(2))
    deduplicated = (
        items.groupBy("basket")
        .agg(array(count("*"), *hashes).alias("contents"))
        .groupBy("contents")
        .agg(F.min("basket").alias("basket"), count("*").alias("alike"))
    )
    return materialize(
        lookup(items, deduplicated.drop("contents"), "basket"), "pooled-baskets"
    )


def _extend_itemsets(frontier: DataFrame) -> DataFrame:
    return frontier.select(
        "*", posexplode("rest").alias("position", "newcomer")
    ).select(
        array_append("members", col("newcomer")).alias("members"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "alike",
    )
