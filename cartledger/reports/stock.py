"""Inventory reports: stock reconciliation and FIFO gross margin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    zeroifnull,
)

from cartledger.functions.clock import sale_date, sale_month
from cartledger.functions.money import as_double, revenue
from cartledger.operators.joins import lookup
from cartledger.operators.ranking import with_running_total
from cartledger.schemas import SALE_COLUMNS
from cartledger.session import materialize, estimate_num_partitions


def stock_reconciliation(
    stock_levels: DataFrame, purchase_orders: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return stock counts that differ from the previous count plus receipts minus sales.

    If a day has multiple counts, the lowest is used. Returns are not restocked. All three inputs
    are first aggregated to one row per product and day. The partition count scales with the input
    row count to keep task size bounded.
    """
    group_keys = ["product_id", "stock_date"]
    row_count = sum(df.count() for df in (stock_levels, purchase_orders, transactions))
    num_partitions = estimate_num_partitions(stock_levels.sparkSession, row_count)
    # Keys are nearly unique, so aggregating before the shuffle would hold a whole scan in memory.
    daily_counts = (
        stock_levels.select(*group_keys, "on_hand")
        .dropna()
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.min("on_hand").alias("on_hand"))
    )

    def sum_daily_units(df: DataFrame, date_col: Column, alias: str) -> DataFrame:
        grouped = df.groupBy("product_id", date_col.alias("stock_date"))
        return grouped.agg(F.sum("quantity").alias(alias))

    received = sum_daily_units(
        _filter_received_orders(purchase_orders), col("received_on"), "received"
    )
    sold = sum_daily_units(_sales(transactions), sale_date(), "sold")
    daily_df = daily_counts.unionByName(received, True).unionByName(sold, True)
    date_window = Window.partitionBy("product_id").orderBy("stock_date")
    cumulative_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = daily_df.repartition(num_partitions, "product_id").withColumns(
        {
            name: zeroifnull(F.sum(name).over(cumulative_window))
            for name in ("received", "sold")
        }
    )
    received_units, sold_units = (
        col(name) - lag(name).over(date_window) for name in ("received", "sold")
    )
    expected_units = lag("on_hand").over(date_window) + received_units - sold_units
    reconciled_df = cumulative_df.filter(isnotnull("on_hand")).select(
        "product_id",
        "stock_date",
        lag("stock_date").over(date_window).alias("previous_date"),
        received_units.alias("received_units"),
        sold_units.alias("sold_units"),
        expected_units.alias("expected_units"),
        "on_hand",
        (col("on_hand") - expected_units).alias("difference"),
    )
    return reconciled_df.filter(col("difference") != 0)


def fifo_gross_margin(transactions: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, FIFO cost of goods sold and gross margin per product.

    The nth unit sold takes the cost of the nth unit received, even if it was received after the
    sale. It is uncosted if there is no such unit or its cost is null. To avoid exploding to one row
    per unit, months and orders are treated as ranges of unit numbers and matched by their overlap.
    """
    month_window = Window.partitionBy("product_id").orderBy("sale_month")
    monthly_sales = (
        _sales(transactions)
        .groupBy("product_id", sale_month().alias("sale_month"))
        .agg(F.sum("quantity").alias("units"), revenue().alias("revenue"))
        .withColumn("last_sold", F.sum("units").over(month_window))
    )
    monthly_sales = materialize(monthly_sales, "product-months")
    month_ranges = collect_list(struct("sale_month", "units", "last_sold")).alias(
        "months"
    )

    last_sold = col("last_sold")
    last_received = col("last_received")
    overlap_start = greatest(last_sold - col("units"), last_received - col("quantity"))
    overlap_units = greatest(
        least(last_sold, last_received) - overlap_start, lit(0)
    ).cast("int")
    orders = _with_cumulative_units(_filter_received_orders(purchase_orders)).filter(
        isnotnull("unit_cost")
    )
    monthly_costs = (
        lookup(
            orders, monthly_sales.groupBy("product_id").agg(month_ranges), "product_id"
        )
        .select(*orders.columns, inline("months"))
        .groupBy("product_id", "sale_month")
        .agg(
            F.sum(overlap_units).alias("costed_units"),
            F.sum(overlap_units * col("unit_cost")).alias("cost"),
        )
    )
    cost = zeroifnull("cost")
    return monthly_sales.join(
        monthly_costs, ["product_id", "sale_month"], "left"
    ).select(
        "product_id",
        "sale_month",
        "units",
        (col("units") - zeroifnull("costed_units")).alias("uncosted_units"),
        as_double("revenue"),
        cost.cast("double").alias("cost"),
        (col("revenue") - cost).cast("double").alias("margin"),
    )


def _sales(transactions: DataFrame) -> DataFrame:
    """Return sales with a product, timestamp and positive quantity, deduplicated across batches."""
    valid_df = transactions.dropna(subset=["product_id", "event_time"])
    return valid_df.filter(col("quantity") > 0).select(*SALE_COLUMNS).distinct()


def _filter_received_orders(purchase_orders: DataFrame) -> DataFrame:
    return purchase_orders.dropna(subset=["product_id", "received_on"]).filter(
        col("quantity") > 0
    )


def _with_cumulative_units(receipts: DataFrame) -> DataFrame:
    """Add ``last_received``: the product's cumulative units received, including the current order.

    The running total is range-partitioned across all products, so no single task has to sort all
    of a product's orders.
    """
    cumulative_df = with_running_total(
        receipts, ["product_id", "received_on", "order_id"], "quantity"
    )
    running_total = col("running_total")
    offsets = cumulative_df.groupBy("product_id").agg(
        F.min(running_total - col("quantity")).alias("earlier")
    )
    return lookup(cumulative_df, offsets, "product_id").select(
        "product_id",
        "quantity",
        "unit_cost",
        (running_total - col("earlier")).alias("last_received"),
    )
