"""Running totals by customer and by sale date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lead,
    lit,
    max_by,
    row_number,
)

from cartledger.functions.clock import sale_date
from cartledger.functions.money import as_double, revenue, total
from cartledger.operators.batches import filter_by_load_dates, collect_load_dates
from cartledger.operators.curation import deduplicate_transactions
from cartledger.schemas import MONEY_TOTAL, build_schema
from cartledger.sources.tables import new_load_id
from cartledger.sources.warehouse import Warehouse

CUSTOMER_TOTAL_SCHEMA = build_schema(
    customer_id="string",
    order_count="long",
    units="long",
    revenue=MONEY_TOTAL,
    first_event="timestamp_ntz",
    last_event="timestamp_ntz",
    batches="long",
)

REVENUE_REVISION_SCHEMA = build_schema(
    sale_date="date",
    load_date="date",
    revision="integer",
    added_facts="long",
    added_revenue=MONEY_TOTAL,
    total_revenue=MONEY_TOTAL,
    is_current="boolean",
)


def merge_customer_totals(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> DataFrame:
    """Merge unprocessed batches into ``customer_totals`` and return the table.

    Each merge first records its batches in a ledger under its load ID. They count as applied only
    once that ID is committed to the table, so each batch is applied exactly once even if a run
    fails partway through.
    """
    table = warehouse.keyed_table(
        "customer_totals", CUSTOMER_TOTAL_SCHEMA, key=["customer_id"]
    )
    ledger = warehouse.ledger("customer_totals_batches")
    dates_by_load_id = ledger.batches_by_step()
    applied_dates = {
        day for load_id in table.load_ids() for day in dates_by_load_id[load_id]
    }
    if new_dates := [
        day for day in collect_load_dates(raw_transactions) if day not in applied_dates
    ]:
        facts = deduplicate_transactions(
            filter_by_load_dates(raw_transactions, new_dates)
        )
        load_id = new_load_id()
        ledger.record(load_id, new_dates)
        table.merge(_aggregate_customer_totals(facts), _merge_totals, load_id)
    return table.read().withColumn("revenue", as_double("revenue"))


def restate_daily_revenue(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> DataFrame:
    """Merge batches into ``daily_revenue`` and return the table.

    Each batch adds one revision per sale date it affects. Superseded revisions are retained so
    that previously reported figures remain auditable.
    """
    additions = (
        deduplicate_transactions(raw_transactions)
        .filter(col("event_time").isNotNull())
        .groupBy(sale_date().alias("sale_date"), "load_date")
        .agg(count("*").alias("added_facts"), revenue().alias("added_revenue"))
    )
    table = warehouse.keyed_table(
        "daily_revenue",
        REVENUE_REVISION_SCHEMA,
        key=["sale_date", "load_date"],
        match_on=["sale_date"],
        buckets=1,  # The row count is bounded by the number of dates, so one bucket is enough.
    )
    table.merge(additions, _merge_revisions)
    return table.read().withColumns(
        {n: as_double(n) for n in ("added_revenue", "total_revenue")}
    )


def _aggregate_customer_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        count("transaction_id").alias("order_count"),
        total("quantity").alias("units"),
        revenue().alias("revenue"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count_distinct("load_date").alias("batches"),
    )


def _merge_totals(stored: DataFrame, offered: DataFrame) -> DataFrame:
    return (
        stored.unionByName(offered)
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "units", "revenue", "batches")
            ),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )


def _merge_revisions(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Rebuild revisions for the dates in ``additions``. A replayed batch overwrites its rows."""
    combined = stored.select(*additions.columns, lit(False).alias("is_offered")).union(
        additions.withColumn("is_offered", lit(True))
    )
    revision_window = Window.partitionBy("sale_date").orderBy("load_date")
    return (
        combined.groupBy("sale_date", "load_date")
        .agg(
            *(
                max_by(n, "is_offered").alias(n)
                for n in ("added_facts", "added_revenue")
            )
        )
        .withColumn("revision", row_number().over(revision_window))
        .withColumn("total_revenue", F.sum("added_revenue").over(revision_window))
        .withColumn("is_current", lead("load_date").over(revision_window).isNull())
    )
