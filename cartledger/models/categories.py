"""Product category prediction from product name tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
)

from cartledger.functions.picking import first_by
from cartledger.operators.catalog import current_categories, current_names
from cartledger.operators.joins import lookup, prevent_broadcast
from cartledger.operators.ranking import top_k
from cartledger.session import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Added to every name as a fallback token that votes for the most frequent category.
WILDCARD_TOKEN = ""
# Votes are weighted by token precision raised to this power, so one discriminative token outweighs
# several ambiguous ones.
SHARPENING_EXPONENT = 4


def predict_categories(raw_catalog: DataFrame) -> DataFrame:
    """Return every named product with its ``known_category`` and ``predicted_category``.

    Each token votes for its most frequent category. The model is purely count-based, so
    subtracting a product's own counts is equivalent to retraining without it. Every product is
    scored this way, which gives a leave-one-out evaluation on the labelled products.
    """
    labels = current_categories(raw_catalog).withColumnRenamed(
        "category", "known_category"
    )
    products = materialize(
        current_names(raw_catalog).join(labels, "product_id", "left"), "products"
    )
    name_tokens = regexp_extract_all(lower("product_name"), lit(WORD_PATTERN), 0)
    tokens = products.withColumn(
        "word", explode(array_union(name_tokens, lit([WILDCARD_TOKEN])))
    )

    def subtract_own_count(candidate: Column) -> Column:
        is_own_category = candidate["category"].eqNullSafe(col("known_category"))
        return candidate.withField(
            "products", candidate["products"] - is_own_category.cast("int")
        )

    other_labelled_count = col("labelled") - isnotnull("known_category").cast("int")
    precision = col("vote.products") / (other_labelled_count + 1)
    predictions = (
        lookup(prevent_broadcast(tokens), _word_counts(tokens), "word")
        .withColumn("vote", array_max(transform("leaders", subtract_own_count)))
        .filter(col("vote.products") > 0)
        .groupBy("product_id", "vote.category")
        .agg(F.sum(precision**SHARPENING_EXPONENT).alias("support"))
        .groupBy("product_id")
        .agg(
            first_by("category", [-col("support"), "category"]).alias(
                "predicted_category"
            )
        )
    )
    return products.join(predictions, "product_id", "left")


def _word_counts(tokens: DataFrame) -> DataFrame:
    """Return each token's ``labelled`` product count and top two categories (``leaders``).

    Leaving out a product decrements only one category, so the top two are sufficient.
    """
    counts = (
        tokens.filter(col("known_category").isNotNull())
        .groupBy("word", col("known_category").alias("category"))
        .agg(count("*").alias("products"))
    )
    top_categories = (
        top_k(counts, [desc("products"), desc("category")], 2, per=["word"])
        .groupBy("word")
        .agg(collect_list(struct("products", "category")).alias("leaders"))
    )
    return top_categories.join(
        counts.groupBy("word").agg(F.sum("products").alias("labelled")), "word"
    )
