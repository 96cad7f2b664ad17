"""Entry points that train and apply each model on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartledger.functions.clock import sale_date
from cartledger.models import (
    anomalies,
    demand,
    late_sales,
    lifetime_value,
    repeat_purchase,
    segments,
)
from cartledger.models.categories import predict_categories
from cartledger.models.holdout import data_end_date, holdout_cutoff
from cartledger.models.recommendations import recommend_products
from cartledger.sources.dataset import facts, raw_catalog, raw_transactions


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(facts(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the four-week holdout."""
    sales = facts(spark, data_dir)
    predictions = repeat_purchase.predict_repeat_purchases(sales, holdout_cutoff(sales))
    repeat_purchase.report_metrics(predictions)
    return predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding the four-week holdout from training."""
    sales = raw_transactions(spark, data_dir)
    return recommend_products(sales.filter(sale_date() < holdout_cutoff(sales)))


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of every named product from its name."""
    return predict_categories(raw_catalog(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the four-week holdout."""
    sales = facts(spark, data_dir)
    catalog = raw_catalog(spark, data_dir)
    forecast = demand.forecast_category_demand(sales, catalog, holdout_cutoff(sales))
    demand.report_error(forecast)
    return forecast


def outstanding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late-arriving sales still outstanding for each batch."""
    return late_sales.outstanding_sales(facts(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from the prices paid."""
    return demand.price_elasticity(facts(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's future spend as of the latest load date."""
    sales = facts(spark, data_dir)
    return lifetime_value.customer_lifetime_value(sales, data_end_date(sales))


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each fact relative to its customer and product."""
    catalog = raw_catalog(spark, data_dir)
    return anomalies.unusual_transaction_scores(facts(spark, data_dir), catalog)
