"""Rebuild the curated tables by replaying a log of append-mode runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from cartledger.operators.curation import (
    deduplicate_listings,
    deduplicate_transactions,
    reprice,
)
from cartledger.operators.run_log import CURATE_JOB, MASTER_JOB, get_successful_runs
from cartledger.sources.warehouse import Warehouse


def replay_runs(
    warehouse: Warehouse,
    job_runs: DataFrame,
    raw_transactions: DataFrame,
    raw_catalog: DataFrame,
) -> None:
    """Replay the successful runs in ``job_runs`` into empty curated tables.

    Each run appends one copy of its batch. Order matters in only one case: a master run before its
    batch's first curation had no facts, so it kept the listed prices. The whole log therefore
    reduces to one append per table, regardless of the number of runs.
    """
    runs = get_successful_runs(job_runs).withColumn(
        "turn", struct("run_time", "run_id")
    )
    curation_runs = (
        runs.filter(col("job_name") == CURATE_JOB)
        .groupBy("load_date")
        .agg(count("*").alias("copies"), F.min("turn").alias("first_curation"))
    )
    ran_after_curation = coalesce(col("turn") > col("first_curation"), lit(False))
    master_runs = (
        runs.filter(col("job_name") == MASTER_JOB)
        .join(curation_runs, "load_date", "left")
        .groupBy("load_date", ran_after_curation.alias("found_facts"))
        .agg(count("*").alias("copies"))
    )

    # Both summaries have at most two rows per calendar day, so they are safe to broadcast.
    facts = deduplicate_transactions(raw_transactions).join(
        broadcast(curation_runs), "load_date"
    )
    warehouse.facts.append(_replicate_per_run(facts))

    listings = deduplicate_listings(raw_catalog).withColumn(
        "listed_price", col("price")
    )
    master = reprice(listings, warehouse.facts.read()).join(
        broadcast(master_runs), "load_date"
    )
    price = when(col("found_facts"), col("price")).otherwise(col("listed_price"))
    warehouse.product_master.append(
        _replicate_per_run(master.withColumn("price", price))
    )


def _replicate_per_run(df: DataFrame) -> DataFrame:
    copy_number = explode(sequence(lit(1), "copies"))
    return df.hint("rebalance", "load_date").withColumn("copy", copy_number)
