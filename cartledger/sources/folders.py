"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder at ``location`` if needed and return its fully qualified path."""
    file_system, path = get_hadoop_fs_and_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI."""
    file_system, path = get_hadoop_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names directly under ``location``, or an empty list if it is missing."""
    file_system, path = get_hadoop_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a new file at ``location`` and return its fully qualified path."""
    file_system, path = get_hadoop_fs_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


def get_hadoop_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
