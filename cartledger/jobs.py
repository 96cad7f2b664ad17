"""The analyses and merges that can be run by name over a stored warehouse.

Each is a plain function. The names of its parameters say which of the warehouse's tables it needs.
"""

import inspect
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from cartledger.merges import products as product_merges
from cartledger.merges import totals as total_merges
from cartledger.merges import transactions as transaction_merges
from cartledger.models import (
    anomalies,
    categories,
    demand,
    holdout,
    late_sales,
    lifetime_value,
    recommendations,
    repeat_purchase,
    segments,
)
from cartledger.operators.baskets import build_baskets
from cartledger.quality import (
    batches,
    catalog,
    corrections,
    prices,
    spellings,
    transactions,
)
from cartledger.reports import (
    baskets,
    customers,
    headline,
    inventory,
    products,
    revenue,
)
from cartledger.sketches import summaries
from cartledger.sources.tables import DatedTable
from cartledger.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


ANALYSES = _index_by_name(
    headline.top_products,
    headline.average_order_value,
    headline.revenue_by_category,
    products.product_sales,
    products.discounts_against_list_price,
    products.product_abc_classes,
    products.product_demand_profile,
    products.match_returns,
    inventory.reorder_points,
    inventory.suspected_stockouts,
    revenue.top_products_per_category,
    revenue.category_revenue_trend,
    revenue.category_month_totals,
    revenue.monthly_checkout_value,
    revenue.price_volume_effects,
    customers.customer_rfm_scores,
    customers.cohort_retention,
    customers.repurchase_intervals,
    customers.shopping_sessions,
    customers.rolling_active_customers,
    baskets.products_bought_together,
    baskets.frequent_product_sets,
    baskets.product_affinity_groups,
    baskets.product_centrality,
    batches.transaction_batch_profile,
    batches.batch_drift,
    batches.catalog_batch_profile,
    batches.late_arrival_profile,
    batches.revenue_reconciliation,
    corrections.corrected_category_revenue,
    transactions.conflicting_transactions,
    transactions.suspected_double_charges,
    transactions.orphan_sales,
    prices.price_repair_audit,
    prices.price_outliers,
    catalog.catalog_changes,
    catalog.fill_catalog_gaps,
    catalog.duplicate_listings,
    spellings.miskeyed_ids,
    spellings.misspelled_categories,
    summaries.amount_quantiles,
    summaries.heavy_hitters,
    summaries.audit_sample,
    segments.customer_segments,
    repeat_purchase.predict_repeat_purchases,
    recommendations.recommend_products,
    categories.predict_categories,
    demand.forecast_category_demand,
    late_sales.outstanding_sales,
    demand.price_elasticity,
    lifetime_value.customer_lifetime_value,
    anomalies.unusual_transaction_scores,
)

MERGES = _index_by_name(
    product_merges.upsert_current_products,
    product_merges.merge_product_history,
    transaction_merges.upsert_transaction_versions,
    transaction_merges.merge_first_deliveries,
    total_merges.merge_customer_totals,
    total_merges.restate_daily_revenue,
)


def run_job(
    job: Job,
    warehouse: Warehouse,
    load_dates: Collection[date] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Run ``job`` over the given batches of the warehouse, or over all if none is given.

    A model predicts from ``as_of`` on, which is by default the newest load date.
    """

    def rows_of(table: DatedTable) -> DataFrame:
        return table.read_batches(load_dates) if load_dates else table.read()

    def argument(name: str) -> object:
        match name:
            case "warehouse":
                return warehouse
            case "raw_transactions":
                return rows_of(warehouse.raw_transactions)
            case "raw_catalog":
                return rows_of(warehouse.raw_catalog)
            case "master":
                return rows_of(warehouse.product_master)
            case "facts" | "transactions" | "history":
                return rows_of(warehouse.facts)
            case "baskets":
                return build_baskets(rows_of(warehouse.facts))
            case "cutoff" | "today":
                return as_of or holdout.data_end_date(rows_of(warehouse.facts))
        raise TypeError(f"A warehouse has nothing to pass to {job.__name__} as {name}.")

    parameters = inspect.signature(job).parameters.values()
    return job(*(argument(p.name) for p in parameters if p.default is p.empty))
