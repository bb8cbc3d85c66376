"""File utilities built on the Spark session's Hadoop FileSystem API."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, defaulting to the session's scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden folders directly under ``path``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_empty_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the URIs of non-hidden, zero-byte files directly under ``path``, without holding the full listing in memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if (
            not status.getLen()
            and status.isFile()
            and not status.getPath().getName().startswith(("_", "."))
        ):
            yield status.getPath().toUri().toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted recursively on application exit. Does nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder created by this run. Never pass a caller-supplied path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder to ``new_path``, creating parent folders as needed. Fails if the target already exists."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {path} to {new_path}.")
