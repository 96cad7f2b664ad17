"""A merge-on-read table that supports upserts and exposes the latest row per key."""

from collections.abc import Callable, Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from cartledger.schemas import conform_to_schema, build_schema
from cartledger.session import shuffle_partitions
from cartledger.sources.folders import list_entry_names
from cartledger.sources.tables import Table, new_load_id

# Reserved load IDs that mark a merge as a full snapshot or as insert-only (new keys).
FULL_COPY = "full-copy"
INSERTS = "inserts"


class KeyedTable:
    """Upserts on plain Parquet, which has no ``MERGE INTO``.

    Each merge writes only its inserted or updated rows as one new partition, and reads return the
    latest row per key. Merges are therefore atomic and never rewrite existing data. The table is
    bucketed, so lookups and reads do not shuffle existing rows.

    ``match_on`` is the subset of ``key`` used to match incoming rows to existing ones. ``among``
    is a predicate on the key that narrows the lookup; filtering on the ``sort_by`` column also
    skips most of each file. After ``merges_per_copy`` merges, the current rows are compacted into
    a full snapshot, and later reads start from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        key: Sequence[str],
        *,
        match_on: Sequence[str] | None = None,
        sort_by: str | None = None,
        buckets: int | None = None,
        merges_per_copy: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = tuple(key)
        self._key_hash = xxhash64(*(match_on or key))
        self._matches_whole_key = set(match_on or key) == set(key)
        self._sorting = f"SORTED BY ({sort_by})" if sort_by else ""
        self._buckets = buckets or shuffle_partitions(spark)
        self._merges_per_copy = merges_per_copy
        self._changes = Table(
            spark,
            name,
            location,
            build_schema(schema, key_hash="long", merge_number="long"),
            partition_by=("buckets", "merge_number", "load_id"),
        )

    def ensure(self) -> Self:
        """Create the table if it is missing, by default with one bucket per shuffle partition.

        If data files already exist, their bucket count takes precedence.
        """
        for folder in list_entry_names(self.spark, self._changes.location):
            if folder.startswith("buckets="):
                self._buckets = int(folder.removeprefix("buckets="))
        bucket_clause = (
            f"CLUSTERED BY (key_hash) {self._sorting} INTO {self._buckets} BUCKETS"
        )
        self._changes.ensure(bucket_clause)
        return self

    def has_rows(self) -> bool:
        """Return whether any rows have been written, without creating the table."""
        names = list_entry_names(self.spark, self._changes.location)
        return any(name.startswith("buckets=") for name in names)

    def read(
        self, matching: DataFrame | None = None, among: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``matching`` on ``match_on``.

        The join key is a 64-bit hash, so a rare collision can return an extra row.
        """
        active_merges = self._live_merges()
        df = self._rows_of(active_merges, among)
        if matching is not None and active_merges:
            lookup_hashes = matching.select(self._key_hash.alias("key_hash")).distinct()
            df = df.join(lookup_hashes, "key_hash", "semi")
        delta_load_ids = list(active_merges.values())[1:]
        if any(load_id != INSERTS for load_id in delta_load_ids):
            key_window = Window.partitionBy("key_hash", *self.key).orderBy(
                desc("merge_number")
            )
            df = df.withColumn("age", row_number().over(key_window)).filter(
                col("age") == 1
            )
        return df.select(*self.schema.names)

    def load_ids(self) -> set[str]:
        """Return the IDs of the loads that have modified the table."""
        return set(self._merges().values())

    def merge(
        self,
        incoming_df: DataFrame,
        resolver: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
        among: Column | None = None,
    ) -> None:
        """Look up the matching existing rows and upsert ``resolver(existing_df, incoming_df)``."""
        self.upsert(resolver(self.read(incoming_df, among), incoming_df), load_id)

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``df`` unless ``load_id`` has already been merged. Expects one row per key."""
        if load_id is None or load_id not in self.load_ids():
            self._add(df, load_id or new_load_id())

    def insert_missing(self, df: DataFrame, among: Column | None = None) -> None:
        """Insert the rows of ``df`` whose keys are not in the table. Expects one row per key."""
        self._add(self.missing(df, among), INSERTS)

    def missing(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, using null-safe equality."""
        if not self._matches_whole_key:
            raise ValueError(
                "With match_on, all rows that match would be compared pair by pair."
            )
        existing_keys = self._rows_of(self._live_merges(), among).select(
            col("key_hash").alias("stored_hash"), struct(*self.key).alias("stored_key")
        )
        # Use between(): an equality would become a second join key and shuffle the existing rows.
        same_key = struct(*self.key).between(col("stored_key"), col("stored_key"))
        same_hash = self._key_hash == col("stored_hash")
        return conform_to_schema(df, self.schema).join(
            existing_keys, same_hash & same_key, "anti"
        )

    def _merges(self) -> dict[int, str]:
        """Return a mapping of merge number to load ID, oldest first."""
        partitions = self._changes.partitions()
        return dict(
            sorted((int(part["merge_number"]), part["load_id"]) for part in partitions)
        )

    def _live_merges(self) -> dict[int, str]:
        merges = self._merges()
        last_snapshot = max(
            (n for n, load_id in merges.items() if load_id == FULL_COPY), default=0
        )
        return {n: load_id for n, load_id in merges.items() if n >= last_snapshot}

    def _rows_of(self, merge_numbers: Iterable[int], among: Column | None) -> DataFrame:
        df = self._changes.read().filter(col("merge_number").isin(list(merge_numbers)))
        return df if among is None else df.filter(among)

    def _add(self, df: DataFrame, load_id: str) -> None:
        active_merges = self._live_merges()
        merge_number = max(active_merges, default=0) + 1
        self._write(df, merge_number, load_id)
        if len(active_merges) >= self._merges_per_copy:
            self._write(self.read(), merge_number + 1, FULL_COPY)

    def _write(self, df: DataFrame, merge_number: int, load_id: str) -> None:
        metadata_cols = {
            "key_hash": self._key_hash,
            "buckets": lit(str(self._buckets)),
            "merge_number": lit(merge_number),
            "load_id": lit(load_id),
        }
        df = conform_to_schema(df, self.schema).withColumns(metadata_cols)
        self._changes.replace_partitions(df.repartition(self._buckets, "key_hash"))


def make_sum_resolver(*key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge resolver that sums existing and incoming values by ``key``."""

    def sum_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in key
        ]
        return existing_df.unionByName(incoming_df).groupBy(*key).agg(*sums)

    return sum_by_key
