"""Entry points that run each report on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.baskets import Baskets, build_baskets
from cartledger.operators.curation import deduplicate_listings
from cartledger.reports import baskets, customers, inventory, products, revenue, stock
from cartledger.sources.dataset import (
    facts,
    purchase_orders,
    raw_catalog,
    raw_transactions,
    stock_levels,
)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime sales totals for every listed product."""
    return products.product_sales(facts(spark, data_dir), raw_catalog(spark, data_dir))


def discounts_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's paid revenue with its revenue at list price."""
    catalog = raw_catalog(spark, data_dir)
    return products.discounts_against_list_price(facts(spark, data_dir), catalog)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC inventory classes."""
    return products.product_abc_classes(facts(spark, data_dir))


def product_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product's daily demand and gaps in sales."""
    return products.product_demand_profile(facts(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point for a one-week lead time."""
    return inventory.reorder_points(facts(spark, data_dir))


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps in a product's sales that suggest a stockout."""
    return inventory.suspected_stockouts(facts(spark, data_dir))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock counts that show unexplained shrinkage or surplus."""
    stock_tables = stock_levels(spark, data_dir), purchase_orders(spark, data_dir)
    return stock.stock_reconciliation(*stock_tables, raw_transactions(spark, data_dir))


def fifo_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly gross margin using FIFO costing."""
    orders = purchase_orders(spark, data_dir)
    return stock.fifo_gross_margin(raw_transactions(spark, data_dir), orders)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return products.match_returns(facts(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two products by revenue for each category and month."""
    return revenue.top_products_per_category(
        facts(spark, data_dir), raw_catalog(spark, data_dir)
    )


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue and week-over-week trend."""
    return revenue.category_revenue_trend(
        facts(spark, data_dir), raw_catalog(spark, data_dir)
    )


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by category and month, with subtotals."""
    return revenue.category_month_totals(
        facts(spark, data_dir), raw_catalog(spark, data_dir)
    )


def monthly_checkout_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the value of first and repeat checkouts by month."""
    return revenue.monthly_checkout_value(facts(spark, data_dir))


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into price, volume, gained and lost products."""
    return revenue.price_volume_effects(facts(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and spend."""
    return customers.customer_rfm_scores(facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month of first purchase."""
    return customers.cohort_retention(facts(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between each customer's purchases."""
    return customers.repurchase_intervals(facts(spark, data_dir))


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's purchases into sessions."""
    return customers.shopping_sessions(facts(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and active customers for each day with sales."""
    return customers.rolling_active_customers(facts(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift."""
    return baskets.products_bought_together(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently bought in one checkout."""
    return baskets.frequent_product_sets(_load_baskets(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by frequent co-purchases."""
    return baskets.product_affinity_groups(_load_baskets(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(_load_baskets(spark, data_dir))


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    # Skip repricing: it only changes the product master's price, which no report reads.
    return deduplicate_listings(raw_catalog(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return build_baskets(raw_transactions(spark, data_dir))
