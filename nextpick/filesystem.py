"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = locate(spark, location)
    return fs.exists(path)


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories matching a glob pattern."""
    fs, path = locate(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, raising ``FileExistsError`` if the target exists."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    fs, path = locate(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = locate(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()
