"""JDBC access to an external SQL database."""

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cartledger.session import observe_metrics

SETTINGS_PREFIX = "spark.cartledger.jdbc."
DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
# Databases that quote identifiers with backticks instead of the standard double quotes.
BACKTICK_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")
# SQLSTATE codes that Derby, MySQL and PostgreSQL return for a missing table or schema.
TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42Y07", "42S02", "42P01")
STAGING_ATTEMPTS = 3
# Number of rows sampled to choose partition bounds for a parallel read. Does not affect results.
SPLIT_SAMPLE_SIZE = 10_000
LOCAL_MASTER_PATTERN = r"local(\[.*\])?"


def new_table_name(prefix: str) -> str:
    """Generate a unique table name by adding a random suffix to ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings with methods for reading and writing tables.

    ``options`` accepts any Spark JDBC option, such as ``user`` and ``password``.
    ``connections`` is the maximum number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """The database at ``spark.cartledger.jdbc.url``, if that is set.

        The other settings with that prefix give ``connections`` and the options.
        """
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            return None
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create an embedded Derby database for experimenting in local mode."""
        if not re.fullmatch(LOCAL_MASTER_PATTERN, spark.sparkContext.master):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url."
            )
        return cls(
            f"jdbc:derby:{tempfile.mkdtemp(prefix='cartledger-')}/database;create=true"
        )

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` exists. Errors other than a missing table or schema propagate."""
        with self._connection(spark) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in TABLE_NOT_FOUND_SQLSTATES:
                    raise
                return False
        return True

    def columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map lowercase column names to their actual names in ``table``."""
        return {name.lower(): name for name in self._load(spark, dbtable=table).columns}

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append ``df`` to ``table`` by column name, creating the table if needed.

        Tasks commit independently, so they write to a staging table. It is renamed if the target
        does not exist, and otherwise copied with a single ``INSERT INTO ... SELECT``.
        """
        spark = df.sparkSession
        staging_table = new_table_name(table)
        is_new = not self.exists(spark, table)
        renamed = False
        target_columns = [] if is_new else self._spelled(spark, table, df.columns)
        try:
            self._stage(df, staging_table)
            if is_new:
                self._rename(spark, staging_table, table)
                renamed = True
            else:
                select_query = f"SELECT {', '.join(map(self._quoted, df.columns))} FROM {staging_table}"
                self._execute(
                    spark,
                    f"INSERT INTO {table} ({', '.join(target_columns)}) {select_query}",
                )
        finally:
            if not renamed and self.exists(spark, staging_table):
                self._execute(spark, f"DROP TABLE {staging_table}")

    def read(
        self, spark: SparkSession, table: str, split_on: str = "price"
    ) -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on the numeric column ``split_on``.

        No key or index is required. Bounds are estimated from the first rows to balance partition
        sizes. Each row is returned once, with null ``split_on`` values in the first partition.
        """
        (column,) = self._spelled(spark, table, [split_on])
        sample_query = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        sample = sorted(
            value
            for (value,) in self._load(spark, query=sample_query).head(
                SPLIT_SAMPLE_SIZE
            )
        )
        bound_indices = (
            len(sample) * partition // self.connections
            for partition in range(1, self.connections)
        )
        bounds = sorted({sample[i] for i in bound_indices if i < len(sample)})
        if not bounds:
            return self._load(spark, dbtable=table)
        predicates = [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._settings()
        )

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Stage ``df`` and verify the row count, as a task retried after commit writes duplicates."""
        save = partial(self._save, table=staging_table, mode="overwrite")
        count_query = f"SELECT COUNT(*) AS stored FROM {staging_table}"
        for _ in range(STAGING_ATTEMPTS):
            metrics = observe_metrics(
                df.repartition(self.connections), {"rows": count("*")}, save
            )
            if (
                self._load(df.sparkSession, query=count_query).first()[0]
                == metrics["rows"]
            ):
                return
        raise RuntimeError(
            f"Tasks kept getting lost while writing {staging_table}; nothing was added."
        )

    def _rename(self, spark: SparkSession, table: str, new_name: str) -> None:
        if not self.url.startswith(BACKTICK_URL_PREFIXES):
            new_name = new_name.rpartition(".")[2]
        is_derby = self.url.startswith("jdbc:derby")
        statement = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self._execute(spark, statement.format(table, new_name))

    def _spelled(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[str]:
        """Resolve ``columns`` case-insensitively against ``table`` and return their quoted names."""
        table_columns = self.columns(spark, table)
        if missing_columns := [
            name for name in columns if name.lower() not in table_columns
        ]:
            raise ValueError(
                f"The table {table} has no column {', '.join(missing_columns)}."
            )
        return [self._quoted(table_columns[name.lower()]) for name in columns]

    def _quoted(self, name: str) -> str:
        return (
            f"`{name}`" if self.url.startswith(BACKTICK_URL_PREFIXES) else f'"{name}"'
        )

    def _load(self, spark: SparkSession, **read_options: str) -> DataFrame:
        return spark.read.load(format="jdbc", **(self._settings() | read_options))

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, dbtable=table, **self._settings())

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a DDL or DML statement directly over JDBC, since Spark has no API for this."""
        with self._connection(spark) as connection:
            connection.createStatement().executeUpdate(statement)

    def _connection(self, spark: SparkSession) -> closing:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _settings(self) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "url": self.url}
