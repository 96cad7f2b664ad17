"""Product recommendations from association rules over co-occurring first purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartledger.operators.curation import is_purchase
from cartledger.operators.joins import lookup, bloom_prefilter, prevent_broadcast
from cartledger.operators.ranking import materialize_with_row_number, ranked_top_k
from cartledger.session import materialize, shuffle_partitions, estimate_num_partitions

# Pseudo-count added to the denominator so that low-support rules get low confidence.
PRIOR_COOCCURRENCES = 50
# Chunk size for processing long purchase histories and rule lists. Does not affect results.
CHUNK_ROWS = 10_000


def recommend_products(
    history: DataFrame, k: int = 10, context: int = 5, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the top ``k`` products in ``history`` that each customer has not yet purchased.

    The model has one hyperparameter: two products co-occur if a customer's first purchases of them
    are at most ``context`` positions apart. A product's ``score`` is the highest confidence among
    its rules whose antecedent the customer has purchased. If there is no such rule, the score is
    the product's share of all purchases minus 1, so best sellers fill the remaining slots.
    """
    spark = history.sparkSession
    purchases = _first_purchases(history)
    num_purchases = purchases.count()
    num_partitions = estimate_num_partitions(
        spark, num_purchases * max(k + 1, 2 * context)
    )
    # Within an antecedent, sorting by count is equivalent to sorting by score.
    rules = _count_cooccurrences(purchases, context, chunk_rows, num_partitions).union(
        _best_seller_rules(purchases)
    )
    rules = materialize_with_row_number(
        rules, ["premise", desc("count"), "product_id"], num_partitions
    )
    antecedents = _summarize_antecedents(rules, k, chunk_rows)

    # For a customer with n products, at most n of an antecedent's top n + k rules are excluded as
    # already purchased, so lower-ranked rules can be pruned.
    customers = purchases.groupBy("customer_id").agg((count("*") + k).alias("depth"))
    customers = materialize(customers, "customers")
    skewed_customers = customers.select(
        "customer_id", ceil(col("depth") / chunk_rows).alias("salts")
    )
    skewed_customers = materialize(
        skewed_customers.filter(col("salts") > 1), "crowded-customers"
    )

    # The first pass uses each antecedent's top k rules. A customer needs a second pass only if the
    # placeholder for the remaining rules ranks in their top k.
    seed_products = purchases.select("customer_id", col("product_id").alias("premise"))
    head_candidates = _head_candidates(seed_products, antecedents)
    ranked = materialize(
        _top_k_unpurchased(
            head_candidates, purchases, skewed_customers, k + 1, num_partitions
        ),
        "first-lists",
    )
    first_pass = ranked.filter(isnotnull("product_id"))
    unresolved = ranked.filter(isnull("product_id") & (col("place") <= k))

    def prefilter_unresolved(df: DataFrame) -> DataFrame:
        return bloom_prefilter(df, unresolved, ["customer_id"])

    thresholds = first_pass.filter(col("place") == k + 1).select("customer_id", "score")
    rerank_customers = customers.join(unresolved, "customer_id", "semi").join(
        thresholds, "customer_id", "left"
    )
    tail_ranges = materialize(
        _tail_rule_ranges(
            prefilter_unresolved(seed_products), rerank_customers, antecedents, k
        ),
        "tails",
    )
    score = coalesce(_confidence(), col("count") / (num_purchases + 1) - 1)
    tail_candidates = _as_candidates(
        _expand_rule_ranges(tail_ranges, rules, chunk_rows), score
    )
    candidates = tail_candidates.union(
        _as_candidates(prefilter_unresolved(first_pass), col("score"))
    )
    reranked = _top_k_unpurchased(
        candidates, prefilter_unresolved(purchases), skewed_customers, k, num_partitions
    )
    resolved = bloom_prefilter(first_pass, unresolved, ["customer_id"], "anti").filter(
        col("place") <= k
    )
    return reranked.unionByName(resolved)


def _confidence() -> Column:
    return col("count") / (col("total") + PRIOR_COOCCURRENCES)


def _candidate_struct(score: Column) -> Column:
    return struct("product_id", score.cast("double").alias("score"))


def _as_candidates(df: DataFrame, score: Column) -> DataFrame:
    return df.select("customer_id", array(_candidate_struct(score)).alias("offers"))


def _first_purchases(history: DataFrame) -> DataFrame:
    """Return each customer's distinct products, numbered (``place``) in first-purchase order."""
    purchases = (
        history.filter(is_purchase() & col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.min("event_time").alias("first_bought"))
    )
    order = [
        "customer_id",
        "first_bought",
        xxhash64("customer_id", "product_id"),
        "product_id",
    ]
    return materialize_with_row_number(
        purchases, order, estimate_num_partitions(history.sparkSession, history.count())
    )


def _top_k_unpurchased(
    candidates: DataFrame,
    purchases: DataFrame,
    skewed_customers: DataFrame,
    k: int,
    num_partitions: int,
) -> DataFrame:
    """Return each customer's top ``k`` candidates, excluding products already purchased.

    Rows are partitioned by customer, so only ``k`` per customer are shuffled again. Rows for
    ``skewed_customers`` are salted by product into ``salts`` buckets.
    """
    combined = candidates.union(_as_candidates(purchases, lit(None)))
    exploded_candidate = explode_outer(when(isnotnull("salts"), col("offers")))
    candidate_array = when(isnull("salts"), col("offers")).otherwise(array("offer"))
    salt = zeroifnull(pmod(xxhash64("offer.product_id"), "salts"))
    scores = (
        lookup(combined, skewed_customers, "customer_id", "left")
        .withColumn("offer", exploded_candidate)
        .select("customer_id", salt.alias("salt"), candidate_array.alias("offers"))
        .repartition(num_partitions, "customer_id", "salt")
        .select("customer_id", "salt", inline("offers"))
        .groupBy("customer_id", "salt", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    ranked = ranked_top_k(scores, [desc("score"), "product_id"], k, per=["customer_id"])
    return ranked.select("customer_id", "place", "product_id", "score")


def _count_cooccurrences(
    purchases: DataFrame, context: int, chunk_rows: int, num_partitions: int
) -> DataFrame:
    """Count the customers for whom each (``premise``, ``product_id``) pair co-occurs.

    Each chunk overlaps the next by ``context`` rows to capture pairs that cross a chunk boundary.
    """
    chunk_id = expr(f"place div {chunk_rows}")
    chunks = sequence(
        expr(f"greatest(place - {context}, 0) div {chunk_rows}"), chunk_id
    )
    window = Window.partitionBy("customer_id", "chunk").orderBy("place")
    next_products = array(
        *(lead("product_id", n).over(window) for n in range(1, context + 1))
    )
    pair_cols = ["product_id", "later"]
    pair_counts = (
        purchases.withColumn("chunk", explode(chunks))
        .repartition(num_partitions, "customer_id", "chunk")
        .withColumn("following", next_products)
        .filter(col("chunk") == chunk_id)
        .select("product_id", explode(array_compact("following")).alias("later"))
        .groupBy(least(*pair_cols).alias("one"), greatest(*pair_cols).alias("other"))
        .count()
    )
    directed_pairs = [
        struct(col(antecedent).alias("premise"), col(consequent).alias("product_id"))
        for antecedent, consequent in (("one", "other"), ("other", "one"))
    ]
    return pair_counts.select(inline(array(*directed_pairs)), "count")


def _best_seller_rules(purchases: DataFrame) -> DataFrame:
    """Return popularity fallback rules, which apply to everyone and have a null ``premise``."""
    buyer_counts = purchases.groupBy("product_id").count()
    return buyer_counts.select(lit(None).cast("string").alias("premise"), "*")


def _summarize_antecedents(rules: DataFrame, k: int, chunk_rows: int) -> DataFrame:
    """Return each antecedent's rule range (``first``, ``last``) and top ``k`` rules (``offers``).

    ``total`` is the sum of its rule counts, or null for best sellers. ``next_score`` is the score
    of the first rule outside the top ``k``, if any.
    """
    ranges = rules.groupBy("premise").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        when(isnotnull("premise"), F.sum("count")).alias("total"),
    )
    ranges = materialize(ranges, "rule-spans")
    tail_start = col("first") + k
    head_ranges = ranges.withColumns(
        {"last": least("last", tail_start), "next": tail_start}
    )
    in_head = col("place") < col("next")
    top_rules = (
        _expand_rule_ranges(head_ranges, rules, chunk_rows)
        .groupBy("premise")
        .agg(
            collect_list(when(in_head, _candidate_struct(_confidence()))).alias(
                "offers"
            ),
            F.max(when(~in_head, _confidence())).alias("next_score"),
        )
    )
    return materialize(ranges.join(top_rules, "premise", "left"), "premises")


def _head_candidates(seed_products: DataFrame, antecedents: DataFrame) -> DataFrame:
    """Return candidates (``offers``) for each purchased product, including those with no rules.

    A placeholder with a null product ID is appended to represent the remaining rules and the best
    sellers.
    """
    null_product = lit(None).cast("string").alias("product_id")
    placeholder = array(struct(null_product, zeroifnull("next_score").alias("score")))
    candidates = coalesce(concat("offers", placeholder), placeholder).alias("offers")
    return lookup(
        prevent_broadcast(seed_products), antecedents, "premise", "left"
    ).select("customer_id", candidates)


def _tail_rule_ranges(
    seed_products: DataFrame, customers: DataFrame, antecedents: DataFrame, k: int
) -> DataFrame:
    """Return the remaining rule ranges that could reach each customer's threshold ``score``.

    The threshold is null if the first-pass list is not full. Best sellers are needed only then.
    """
    range_cols = ["customer_id", "depth", "total", "first", "last"]
    product_ranges = lookup(
        lookup(seed_products, customers, "customer_id"), antecedents, "premise"
    ).filter(col("next_score") >= coalesce("score", "next_score"))
    best_sellers = broadcast(antecedents.filter(isnull("premise")))
    best_seller_ranges = customers.filter(isnull("score")).crossJoin(best_sellers)
    first = col("first") + when(isnull("total"), 0).otherwise(k)
    last = least("last", col("first") + col("depth") - 1)
    ranges = product_ranges.select(*range_cols).union(
        best_seller_ranges.select(*range_cols)
    )
    return ranges.withColumns({"first": first, "last": last}).drop("depth")


def _expand_rule_ranges(
    ranges: DataFrame, rules: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return one row per rule from ``first`` to ``last``, splitting long ranges across tasks."""
    first, last = col("first"), col("last")
    positions = (
        ranges.withColumn("first", explode(sequence(first, last, lit(chunk_rows))))
        .repartition(shuffle_partitions(ranges.sparkSession), *ranges.columns)
        .withColumn(
            "place", explode(sequence(first, least(last, first + chunk_rows - 1)))
        )
        .drop("first", "last")
    )
    return lookup(
        prevent_broadcast(positions),
        bloom_prefilter(rules.drop("premise"), positions, ["place"]),
        "place",
    )
