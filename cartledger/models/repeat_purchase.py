"""Prediction of each customer's probability of a repeat purchase within four weeks."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    get,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from cartledger.models.holdout import HOLDOUT_DAYS
from cartledger.reports.customers import purchase_days
from cartledger.session import materialize, run_concurrently

log = logging.getLogger(__name__)

# Half-lives, in days, for exponentially decayed purchase activity. Each produces one feature.
HALF_LIVES = (14, 56)


@dataclass(frozen=True)
class RepeatPurchaseMetrics:
    """Evaluation metrics for the predictions. All fields are None if there are no customers."""

    area_under_roc: float | None
    mean_probability: float | None
    share_who_bought: float | None


def predict_repeat_purchases(
    facts: DataFrame, cutoff: date, folds: int = 3
) -> DataFrame:
    """Return ``bought_again`` and its ``probability`` for customers who bought before ``cutoff``.

    Customers are hashed by ID into ``folds``. Each fold is scored by a logistic regression fitted
    on the other folds, so a customer's label never leaks into their own prediction.
    """
    age = datediff(lit(cutoff), "day")
    past_age = when(age > 0, age)
    features = {
        "recency": F.log(F.min(past_age)),
        "tenure": F.log(F.max(past_age)),
        "purchase_days": F.log(count(past_age)),
        **{
            f"activity_{d}d": log1p(F.sum(F.pow(0.5, past_age / d))) for d in HALF_LIVES
        },
    }
    customers = (
        purchase_days(facts)
        .groupBy("customer_id")
        .agg(
            bool_or(age.between(1 - HOLDOUT_DAYS, 0)).alias("bought_again"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("recency").isNotNull())
        .withColumn("fold", pmod(xxhash64("customer_id"), lit(folds)))
    )
    customers = materialize(customers, "repeat-purchase-features")
    fold = col("fold")
    train_dfs = [customers.filter(fold != held_out) for held_out in range(folds)]
    fold_probabilities = run_concurrently(
        facts.sparkSession, lambda df: _fit(df, list(features)), train_dfs
    )
    probability = get(array(*fold_probabilities), fold.cast("int"))
    return customers.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def report_metrics(predictions: DataFrame) -> RepeatPurchaseMetrics:
    """Compute and log ROC AUC and calibration metrics for ``predictions``."""
    labelled = predictions.withColumn("label", col("bought_again").cast("double"))
    mean_probability, positive_rate = labelled.agg(
        avg("probability"), avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if positive_rate is None else evaluator.evaluate(labelled)
    metrics = RepeatPurchaseMetrics(auc, mean_probability, positive_rate)
    log.info("Repeat purchases: %s", metrics)
    return metrics


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    num_customers, num_buyers = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_buyers in (0, num_customers):
        return lit((num_buyers + 1) / (num_customers + 2))
    examples = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(examples)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1 + exp(-model.intercept - sum(col(name) * weight for name, weight in weights))
    )
