"""File utilities for any Hadoop-compatible file system."""

from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


class ParquetFileMetadata(NamedTuple):
    """Metadata from a Parquet file's status and footer."""

    path: str
    modified: int
    rows: int
    schema: str


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under the folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_parquet_files(spark: SparkSession, path: str) -> list[ParquetFileMetadata]:
    """Return metadata for the file at `path`, or for all non-hidden files under it.

    Only the Parquet footers are read.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        names = list_names(spark, path)
        return [
            meta
            for name in names
            for meta in list_parquet_files(spark, f"{path}/{name}")
        ]
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromStatus(status, spark._jsc.hadoopConfiguration())
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        row_count = reader.getRecordCount()
        schema = reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()
    return [
        ParquetFileMetadata(
            status.getPath().toString(), status.getModificationTime(), row_count, schema
        )
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using `create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer created {path} first")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder under `parent`. Only the new folder is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `make_temporary_folder` in this run. Reject any other path."""
    if folder not in _temporary_folders:
        raise ValueError(f"{folder} is not a temporary folder of this run")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    _temporary_folders.remove(folder)
