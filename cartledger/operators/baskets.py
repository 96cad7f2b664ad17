"""Shopping baskets of any size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from cartledger.operators.curation import is_purchase
from cartledger.operators.joins import lookup
from cartledger.session import materialize

# Baskets of up to this many lines are stored as arrays. Affects performance only, not results.
MAX_SMALL_BASKET_LINES = 128
PAIR_KEYS = ["product_a", "product_b"]


@dataclass(frozen=True)
class Baskets:
    """Sets of purchased products, grouped by customer and event time.

    ``small`` has a row per ``basket`` with its sorted ``products``. ``large`` has a row per
    ``basket`` and ``product_id``, since such a basket may not fit in a task; it is None if no
    basket is large.
    """

    small: DataFrame
    large: DataFrame | None

    def items(self) -> DataFrame:
        """Return one row per ``basket`` and ``product_id``."""
        items = self.small.select("basket", explode("products").alias("product_id"))
        return items if self.large is None else items.unionByName(self.large)

    def total(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        baskets = self.small.select("basket")
        if self.large is not None:
            baskets = baskets.union(self.large.select("basket").distinct())
        return baskets.agg(count("*")).scalar()

    def product_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``product_id``."""
        return self.items().groupBy("product_id").agg(count("*").alias("baskets"))

    def small_pair_counts(self) -> DataFrame:
        """Count the small ``baskets`` that contain each pair ``product_a`` < ``product_b``."""
        return (
            explode_product_pairs(self.small)
            .groupBy(*PAIR_KEYS)
            .agg(count("*").alias("baskets"))
        )


def build_baskets(
    transactions: DataFrame, small_lines: int = MAX_SMALL_BASKET_LINES
) -> Baskets:
    """Group purchases into baskets, ignoring duplicate rows and load dates."""
    basket_keys = ["customer_id", "event_time"]
    basket = struct(*basket_keys).alias("basket")
    lines = transactions.filter(is_purchase() & col("product_id").isNotNull())
    large_keys = lines.groupBy(*basket_keys).count().filter(col("count") > small_lines)
    large_keys = materialize(large_keys, "large-checkouts")
    large = None
    if not large_keys.isEmpty():
        large = (
            lookup(lines, large_keys, basket_keys, "semi")
            .select(basket, "product_id")
            .distinct()
        )
        large = materialize(large, "large-baskets")
        lines = lookup(lines, large_keys, basket_keys, "anti")
    products = sort_array(collect_set("product_id"))
    small = lines.groupBy(*basket_keys).agg(products.alias("products"))
    return Baskets(
        materialize(small.select(basket, "products"), "small-baskets"), large
    )


def with_pair_values(pairs: DataFrame, products: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b`` from ``products``, dropping unmatched pairs."""
    for side in "ab":
        values = products.select(
            col("product_id").alias(f"product_{side}"),
            col(column).alias(f"{column}_{side}"),
        )
        pairs = lookup(pairs, values, f"product_{side}")
    return pairs


def explode_product_pairs(df: DataFrame) -> DataFrame:
    """Explode each sorted ``products`` array into a row per pair ``product_a`` < ``product_b``."""
    suffix = F.slice("products", col("position") + 2, size("products"))
    exploded = df.select("*", posexplode("products").alias("position", "product_a"))
    return exploded.select("*", explode(suffix).alias("product_b")).drop(
        "products", "position"
    )
