"""Row hashing expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def hash_columns(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, with null flags because Spark's hash skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
