"""Batch and streaming readers for the landing folder, where producers deliver files."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cartledger.functions.clock import date_literal
from cartledger.sources.folders import resolve_uri
from cartledger.sources.listing import list_unscanned

DATED_FOLDER_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z"


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder laid out as ``<path>/<yyyy-MM-dd>/<name>``, by load date.

    Files outside a dated folder use their modification date. If ``load_date`` is set, all files
    are assigned to that batch regardless of layout.
    """

    spark: SparkSession
    path: str
    load_date: date | None = None

    def read(self) -> DataFrame:
        """Return one row per file, with ``file_path``, ``file_text`` and ``load_date``."""
        return self._texts(self.spark.read).unionByName(self.unscanned())

    def read_lines(self) -> DataFrame:
        """Like :meth:`read`, with one row per ``line_text``. Large files are split across tasks."""
        lines = self._texts(self.spark.read, whole=False).unionByName(self.unscanned())
        return lines.withColumnRenamed("file_text", "line_text")

    def watch(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the files visible to a Spark scan, emitting each path once."""
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._texts(reader)

    def subfolders(self) -> dict[str, int | None]:
        """Map each direct subfolder (usually one per day) to its modification time, if known."""
        entries = list_unscanned(self.spark, self._address())
        return dict(entries.filter("is_folder").select("name", "written_ns").collect())

    def subfolders_of(self, files: DataFrame) -> set[str]:
        """Return the names of the :meth:`subfolders` that contain any of the scanned ``files``."""
        depth = urlsplit(self._address()).path.rstrip("/").count("/")
        subfolder_pattern = rf"\A\w+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)/"
        folder = regexp_extract("file_path", subfolder_pattern, 1)
        return {
            unquote(name) for (name,) in files.select(folder).distinct().collect()
        } - {""}

    def unscanned(self, subfolders: Collection[str] | None = None) -> DataFrame:
        """Return the files that Spark scans skip, in the root and ``subfolders`` (default: all).

        These are empty files and hidden files. Hidden files have a null ``file_text``.
        """
        root = self._address()
        folders = self.subfolders() if subfolders is None else subfolders
        entries = list_unscanned(self.spark, root, sorted(folders))
        files = entries.filter(~col("is_folder")).select(
            concat(lit(f"{root}/"), "name").alias("file_path"),
            when(~col("is_hidden"), "").alias("file_text"),
            timestamp_micros(expr("written_ns div 1000")).alias("written_at"),
        )
        return self._dated(files)

    def _address(self) -> str:
        return resolve_uri(self.spark, self.path)

    def _texts(
        self, reader: DataFrameReader | DataStreamReader, whole: bool = True
    ) -> DataFrame:
        files = self._load(
            reader.format("text").schema("value string").option("wholetext", whole)
        )
        text_df = files.select(
            "_metadata.file_path", "value", "_metadata.file_modification_time"
        )
        return self._dated(text_df.toDF("file_path", "file_text", "written_at"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        try:
            return reader.option("recursiveFileLookup", True).load(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(
                f"The landing folder {self.path} does not exist."
            ) from error

    def _dated(self, files: DataFrame) -> DataFrame:
        """Add ``load_date`` and drop ``written_at``."""
        folder_date = regexp_extract("file_path", DATED_FOLDER_PATTERN, 1).try_cast(
            "date"
        )
        inferred_date = coalesce(folder_date, col("written_at").cast("date"))
        load_date = date_literal(self.load_date) if self.load_date else inferred_date
        return files.withColumn("load_date", load_date).drop("written_at")
