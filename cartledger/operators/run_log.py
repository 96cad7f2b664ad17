"""The log of manually triggered job runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

CURATE_JOB = "curate_transactions"
MASTER_JOB = "build_product_master"


def get_successful_runs(job_runs: DataFrame) -> DataFrame:
    """Return the successful runs, each with the ``load_date`` of the batch it processed."""
    return job_runs.filter(col("outcome") == "success").withColumn(
        "load_date", col("run_time").cast("date")
    )
