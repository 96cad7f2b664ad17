"""Checks for inconsistently spelled ids and categories.

Reports use exact string matching, so each variant produces a separate row or fails to match. These
checks suggest a canonical spelling without modifying stored data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartledger.functions.money import amount, as_double, total
from cartledger.functions.picking import first_by
from cartledger.functions.text import normalize_text
from cartledger.operators.curation import deduplicate_listings
from cartledger.operators.joins import lookup
from cartledger.operators.similarity import similar_texts
from cartledger.session import materialize


def miskeyed_ids(facts: DataFrame) -> DataFrame:
    """Find product and customer ids that differ from a more common id only in case or whitespace.

    ``usual_id`` is the variant with the most fact rows, with ties broken by the smallest value.
    """
    ids = (
        facts.withColumnsRenamed({"product_id": "product", "customer_id": "customer"})
        .unpivot(
            [amount().alias("amount")], ["product", "customer"], "id_kind", "id_value"
        )
        .filter(col("id_value").isNotNull())
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("fact_rows"), total("amount").alias("revenue"))
        .withColumn("text", normalize_text("id_value"))
    )
    ids = materialize(ids, "id-spellings")
    most_frequent = first_by("id_value", [-col("fact_rows"), "id_value"])
    canonical = ids.groupBy("id_kind", "text").agg(most_frequent.alias("usual_id"))
    return (
        lookup(ids, canonical, ["id_kind", "text"])
        .filter(col("id_value") != col("usual_id"))
        .select("id_kind", "id_value", "usual_id", "fact_rows", as_double("revenue"))
    )


def misspelled_categories(
    raw_catalog: DataFrame, max_edits: int = 2, min_ratio: int = 5
) -> DataFrame:
    """Find categories within ``max_edits`` of one with at least ``min_ratio`` times as many rows.

    Rows are counted in the product master, and edit distance is measured after normalizing case
    and whitespace. ``usual_category`` is the closest match, with ties broken by the highest row
    count and then the smallest value.
    """
    categories = (
        deduplicate_listings(raw_catalog)
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(count("*").alias("master_rows"))
        .withColumn("text", normalize_text("category"))
    )
    categories = materialize(categories, "category-spellings")
    most_frequent = first_by("category", [-col("master_rows"), "category"])
    canonical = categories.groupBy("text").agg(
        most_frequent.alias("usual_category"), F.max("master_rows").alias("usual_rows")
    )
    matches = similar_texts(canonical.select("text"), max_edits)
    matches = matches.union(matches.select("other", "text", "distance"))
    matches = matches.union(canonical.select("text", "text", lit(0)))

    candidates = lookup(matches, canonical.withColumnRenamed("text", "other"), "other")
    sort_keys = ["distance", -col("usual_rows"), "usual_category"]
    return (
        lookup(categories, candidates, "text")
        .filter(col("usual_rows") >= col("master_rows") * min_ratio)
        .groupBy("category", "master_rows")
        .agg(
            first_by("usual_category", sort_keys).alias("usual_category"),
            F.min("distance").alias("distance"),
        )
    )
