"""Materialized views updated from the fact stream. One stream can feed multiple views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, zeroifnull

from cartledger.functions.clock import is_in_dates, sale_date
from cartledger.functions.money import amount, as_double, safe_divide, revenue, total
from cartledger.operators.batches import collect_distinct_dates
from cartledger.operators.joins import lookup
from cartledger.operators.ranking import ranked_top_k
from cartledger.schemas import MONEY_TOTAL, build_schema
from cartledger.session import cached
from cartledger.sources.keyed_table import make_sum_resolver
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.facts import NewFacts

CUSTOMER_ORDERS_SCHEMA = build_schema(
    customer_id="string", order_count="long", revenue=MONEY_TOTAL
)
BATCH_PRODUCT_KEY = ["load_date", "product_id"]
PRODUCT_REVENUE_SCHEMA = build_schema(
    load_date="date", product_id="string", sales=MONEY_TOTAL
)
CATEGORY_REVENUE_SCHEMA = build_schema(
    load_date="date", category="string", revenue=MONEY_TOTAL
)
DAILY_PRODUCT_REVENUE_SCHEMA = build_schema(
    sale_date="date", product_id="string", revenue=MONEY_TOTAL
)
LEADERBOARD_SCHEMA = build_schema(
    sale_date="date", place="integer", product_id="string", revenue="double"
)


class AverageOrderValue:
    """Revenue, order count and average order value per customer."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.keyed_table(
            "customer_orders", CUSTOMER_ORDERS_SCHEMA, key=["customer_id"]
        )

    def update(self, new_facts: NewFacts) -> None:
        """Upsert the totals for customers with new facts."""
        increments = new_facts.rows.groupBy("customer_id").agg(
            count("transaction_id").alias("order_count"), revenue().alias("revenue")
        )
        self._table.merge(
            increments, make_sum_resolver("customer_id"), new_facts.load_id
        )

    def read(self) -> DataFrame:
        """Return one row per customer."""
        average = safe_divide(col("revenue"), col("order_count"))
        return self._table.read().select(
            "customer_id",
            "order_count",
            as_double("revenue"),
            average.alias("average_order"),
        )


class CategoryRevenue:
    """Revenue per batch and category.

    Revenue is stored per batch and product. A batch's category totals are recomputed whenever its
    facts or master rows change, so earlier sales of a late-arriving product are included.
    """

    def __init__(self, warehouse: Warehouse):
        self._master = warehouse.product_master
        self._products = warehouse.keyed_table(
            "batch_product_revenue",
            PRODUCT_REVENUE_SCHEMA,
            BATCH_PRODUCT_KEY,
            sort_by="load_date",
        )
        self._table = warehouse.batch_table(
            "batch_category_revenue", CATEGORY_REVENUE_SCHEMA
        )
        self._is_caught_up = False

    def update(self, new_facts: NewFacts) -> None:
        """Recompute the affected batches. The first call also backfills missing batches."""
        increments = new_facts.rows.groupBy(*BATCH_PRODUCT_KEY).agg(
            revenue().alias("sales")
        )
        load_dates = set(new_facts.load_dates)
        date_filter = is_in_dates("load_date", load_dates)
        self._products.merge(
            increments,
            make_sum_resolver(*BATCH_PRODUCT_KEY),
            new_facts.load_id,
            date_filter,
        )

        if not self._is_caught_up:
            load_dates |= set(self._master.load_dates()) - set(self._table.load_dates())
        sales = self._products.read(among=is_in_dates("load_date", load_dates))
        listing_sales = lookup(
            self._master.read_batches(load_dates), sales, BATCH_PRODUCT_KEY, "left"
        )
        category_revenue = listing_sales.groupBy("load_date", "category").agg(
            total("sales").alias("revenue")
        )
        with cached(category_revenue):
            self._table.publish(category_revenue, load_dates)
        self._is_caught_up = True

    def read(self) -> DataFrame:
        """Return one row per batch and category in the product master."""
        return self._table.read().withColumn("revenue", as_double("revenue"))


class DailyTopProducts:
    """Daily leaderboard of the top ``k`` products by revenue.

    Daily revenue is stored for all products, since a return can move any of them into the top ``k``.
    """

    def __init__(self, warehouse: Warehouse, k: int = 2):
        self._k = k
        self._totals = warehouse.keyed_table(
            "product_days",
            DAILY_PRODUCT_REVENUE_SCHEMA,
            key=["sale_date", "product_id"],
            sort_by="sale_date",
        )
        self._board = warehouse.keyed_table(
            "daily_top_products",
            LEADERBOARD_SCHEMA,
            key=["sale_date", "place"],
            buckets=1,
        )

    def update(self, new_facts: NewFacts) -> None:
        """Update the totals and rankings for the sale dates in the new facts."""
        # The merge sums the sales, so pre-aggregating here would only add a shuffle.
        increments = new_facts.rows.dropna(subset=["product_id", "event_time"]).select(
            sale_date().alias("sale_date"),
            "product_id",
            zeroifnull(amount()).alias("revenue"),
        )
        date_filter = is_in_dates(
            "sale_date", collect_distinct_dates(increments, "sale_date")
        )
        sum_resolver = make_sum_resolver("sale_date", "product_id")
        self._totals.merge(
            increments, sum_resolver, new_facts.load_id, among=date_filter
        )
        daily_totals = self._totals.read(among=date_filter)
        # Doubles compare much faster than wide decimals, so use the decimal only as a tiebreaker.
        order_by = [col("revenue").cast("double").desc(), desc("revenue"), "product_id"]
        top_products = ranked_top_k(daily_totals, order_by, self._k, ["sale_date"])
        self._board.upsert(top_products, new_facts.load_id)

    def read(self) -> DataFrame:
        """Return one row per sale date and rank."""
        return self._board.read()
