"""Hadoop FileSystem helpers for small files and scratch directories."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage, deleted when the application exits."""
    return f"{_get_scratch_root(spark.sparkContext, _get_shared_dir(spark))}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it recursively when the context exits."""
    folder = new_scratch_dir(spark, purpose)
    file_system, path = _get_fs_and_path(spark.sparkContext, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the catalog and readers resolve the same path."""
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories matching a glob pattern, sorted by path."""
    file_system, path = _get_fs_and_path(spark.sparkContext, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or []]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_once(spark: SparkSession, location: str, text: str) -> bool:
    """Create a file atomically. Return False if it already exists."""
    file_system, path = _get_fs_and_path(spark.sparkContext, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    return not file_system.exists(path) and file_system.rename(temp_path, path)


def move(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a directory within a file system. The destination must not already exist."""
    file_system, src_path = _get_fs_and_path(spark.sparkContext, folder)
    _, dst_path = _get_fs_and_path(spark.sparkContext, destination)
    file_system.mkdirs(dst_path.getParent())
    if not file_system.rename(src_path, dst_path):
        raise OSError(f"could not move {folder} to {destination}")


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONF_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_scratch_root(context: SparkContext, shared_folder: str) -> str:
    root = f"{shared_folder}/tallyhouse-{uuid4().hex}"
    file_system, path = _get_fs_and_path(context, root)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return root


def _get_fs_and_path(
    context: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
