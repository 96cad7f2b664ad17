"""Discovery of the empty and hidden files that Spark scans skip.

Listing runs on the executors, so other file names are never sent to the driver. File systems that
only Hadoop supports are listed on the driver instead, one entry at a time.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartledger.schemas import build_schema
from cartledger.sources.folders import get_hadoop_fs_and_path

ENTRY_SCHEMA = build_schema(
    name="string", is_folder="boolean", is_hidden="boolean", written_ns="long"
)
# Hadoop marker, checksum and temporary files, and the paths that Spark treats as hidden.
INTERNAL_FILE_PATTERN = r"(^|/)(_SUCCESS$|_temporary/|\.[^/]*\.crc$)|\._COPYING_$"
HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"


def list_unscanned(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ()
) -> DataFrame:
    """List folders and empty or hidden files directly in ``root`` or anywhere in ``subfolders``.

    ``root`` is an absolute URI, and names are relative to it. If it is a file, its name is empty.
    """
    arrow_uri = re.sub("^s3a:", "s3:", root)
    folders = ["", *subfolders]

    # Both functions are nested so they are pickled by value and executors do not need this package.
    def filter_unscanned(
        entries: Iterable[tuple[str, int | None, int | None]],
    ) -> pa.Table:
        records = []
        for name, size, mtime_ns in entries:
            is_hidden = bool(
                re.search(HIDDEN_PATH_PATTERN, name or root.rpartition("/")[2])
            )
            if (is_hidden or not size) and not re.search(INTERNAL_FILE_PATTERN, name):
                records.append(
                    dict(
                        zip(
                            ENTRY_SCHEMA.names,
                            (name, size is None, is_hidden, mtime_ns),
                        )
                    )
                )
        return pa.Table.from_pylist(records, to_arrow_schema(ENTRY_SCHEMA))

    def walk_on_executor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = FileSystem.from_uri(arrow_uri)
        for folder in (
            folders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            infos = [file_system.get_file_info(f"{root_path}/{folder}".rstrip("/"))]
            if not infos[0].is_file:
                infos = file_system.get_file_info(
                    FileSelector(infos[0].path, True, bool(folder))
                )
            entries = (
                (info.path[len(root_path) + 1 :], info.size, info.mtime_ns)
                for info in infos
            )
            yield from filter_unscanned(entries).to_batches()

    if not _arrow_can_read(arrow_uri):
        entries = (
            entry
            for folder in folders
            for entry in _walk_on_driver(spark, root, folder)
        )
        return spark.createDataFrame(filter_unscanned(entries), ENTRY_SCHEMA)
    num_tasks = min(len(folders), spark.sparkContext.defaultParallelism)
    return spark.range(len(folders), numPartitions=num_tasks).mapInArrow(
        walk_on_executor, ENTRY_SCHEMA
    )


def _arrow_can_read(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _walk_on_driver(spark: SparkSession, root: str, folder: str) -> Iterator[tuple]:
    file_system, path = get_hadoop_fs_and_path(spark, f"{unquote(root)}/{folder}")
    statuses = file_system.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        name = f"{folder}/{status.getPath().getName()}".lstrip("/")
        is_folder = status.isDirectory()
        yield name, (
            None if is_folder else status.getLen()
        ), status.getModificationTime() * 10**6
        if is_folder and folder:
            yield from _walk_on_driver(spark, root, name)
