"""Category revenue corrected for known data quality issues in the deliveries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from cartledger.functions.money import revenue, total
from cartledger.merges.transactions import VERSION_PRECEDENCE
from cartledger.operators.catalog import with_current_category
from cartledger.quality.transactions import suspected_double_charges
from cartledger.schemas import SALE_COLUMNS
from cartledger.session import materialize


def corrected_category_revenue(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Reconcile fact revenue with corrected revenue, per current category.

    ``superseded_revenue`` comes from redeliveries and versions that were later corrected.
    ``double_charged_revenue`` comes from suspected double charges among the remaining sales.
    """
    latest_sales = materialize(_get_latest_sales(facts), "final-sales")
    stages = {
        "delivered": facts,
        "final": latest_sales,
        "doubled": suspected_double_charges(latest_sales),
    }
    product_revenue = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.groupBy("product_id").agg(revenue().alias(name))
            for name, df in stages.items()
        ),
    )
    metric_exprs = {
        "fact_revenue": total("delivered"),
        "superseded_revenue": total("delivered") - total("final"),
        "double_charged_revenue": total("doubled"),
        "corrected_revenue": total("final") - total("doubled"),
    }
    return (
        with_current_category(product_revenue, raw_catalog)
        .groupBy("category")
        .agg(*(expr.cast("double").alias(name) for name, expr in metric_exprs.items()))
    )


def _get_latest_sales(facts: DataFrame) -> DataFrame:
    """Return the latest version per transaction id, deduplicating null-id sales by their values."""
    fallback_key = when(isnull("transaction_id"), struct(*SALE_COLUMNS))
    return (
        facts.groupBy("transaction_id", fallback_key)
        .agg(F.max(struct(*VERSION_PRECEDENCE)).alias("latest"))
        .select("transaction_id", "latest.*")
    )
