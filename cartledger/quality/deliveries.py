"""Validate delivered files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, nullif, sha2

from cartledger.operators.joins import lookup
from cartledger.sources.feeds import Feed


def validate_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's validation status, bad record count and the file it duplicates, if any.

    ``files`` has ``file_id``, ``load_date`` and ``file_text``. Files are compared by SHA-256
    digest to avoid shuffling their contents.
    """
    files = files.withColumn("digest", sha2("file_text", 256))
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original"))
    inspected = feed.inspect_files(files).withColumn("records", array_size("records"))
    return lookup(inspected, originals, "digest", "left").select(
        lit(feed.name).alias("feed"),
        "file_id",
        "load_date",
        "status",
        col("records").cast("long"),
        col("bad_records").cast("long"),
        nullif("original", "file_id").alias("repeat_of"),
    )
