"""Helpers for naming, listing and creating folders on any file system that Spark is configured to use."""

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, sha2, when

from embank.functions.text import matches

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,119}"


def folder_name(name: str) -> str:
    """Return the folder name for a tenant, source or table: ``name`` if path-safe, otherwise ``~`` plus its digest."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else "~" + hashlib.sha256(name.encode()).hexdigest()
    )


def folder_name_expr(name: Column) -> Column:
    """Build the column expression equivalent of :func:`folder_name`."""
    return when(matches(name, _SAFE_NAME_PATTERN), name).otherwise(
        concat(lit("~"), sha2(name, 256))
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_relative_paths(spark: SparkSession, root: str, pattern: str) -> set[str]:
    """Return the paths that match a glob pattern, relative to ``root``."""
    file_system, path = _resolve_hadoop_path(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(path)
    if not statuses:
        return set()
    # Fetch all paths from the JVM as one string, since a Py4J call per path would take longer than the listing.
    jvm = spark._jvm
    paths = jvm.scala.Predef.genericWrapArray(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    ).mkString("\0")
    return {"/".join(path.split("/")[-depth:]) for path in paths.split("\0")}


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def make_exclusive_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a folder, raising if it already exists. It is deleted only when the returned callback is called."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return lambda: file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Like :func:`make_exclusive_folder`, but delete the folder on application exit if it was not released earlier."""
    delete_folder = make_exclusive_folder(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)

    def release() -> None:
        delete_folder()
        file_system.cancelDeleteOnExit(path)

    return release
