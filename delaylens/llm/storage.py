"""Intermediate tables in the shared work folder, and keys that tell table rows apart."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.session import run_dir

# Lets Spark remove the shuffle files of a query as soon as the query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result starts from files that every executor can reach, so nothing before it is computed again,
    also not after an executor is lost. Shuffle files that the write has made are removed with its end.
    """
    spark = frame.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` has returned and that nothing reads any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(*columns: str | Column) -> Column:
    """A 64-bit hash of a row's columns. Rows that are equal in all of them share it."""
    return F.xxhash64(*columns)


def without(frame: DataFrame, *names: str) -> str:
    """The first of ``names``, with underscores added until no column of ``frame`` is called so."""
    name, taken = names[0], {c.lower() for c in frame.columns} | {n.lower() for n in names[1:]}
    while name.lower() in taken:
        name += "_"
    return name
