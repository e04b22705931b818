"""Small tables kept as whole versions: readers take the newest, and a write that stops leaves none.

A version is written aside and then renamed to `v=<n>`. Renaming is one step on HDFS and local disks, so a version is
complete as soon as it has its name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class AlreadyThere(RuntimeError):
    """The place that a folder was to be moved to is taken."""


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = file_system(spark, path)
    return fs.exists(jvm_path)


def publish(spark: SparkSession, prepared: str, target: str) -> None:
    """Move a finished folder to its place, where readers see all of it at once."""
    fs, source = file_system(spark, prepared)
    _, place = file_system(spark, target)
    if fs.exists(place) or not fs.rename(source, place):
        raise AlreadyThere(f"could not move {prepared} to {target}")


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the finished versions under a table folder."""
    fs, path = file_system(spark, table_path)
    if not fs.exists(path):
        return []
    found = (status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
    numbers = sorted(int(name[2:]) for name in found if name.startswith("v=") and name[2:].isdigit())
    return [n for n in numbers if path_exists(spark, f"{table_path}/v={n}/_SUCCESS")]


def read_latest(spark: SparkSession, table_path: str, empty: DataFrame) -> DataFrame:
    """The newest version of a small table, or `empty` when none is stored."""
    found = versions(spark, table_path)
    return spark.read.schema(empty.schema).parquet(f"{table_path}/v={found[-1]}") if found else empty


def write_next(df: DataFrame, table_path: str, number: int | None = None) -> DataFrame:
    """Write `df` as the next version of a table and read it back from there.

    With `number`, it is that version or none: AlreadyThere tells that another writer was faster.
    """
    spark = df.sparkSession
    prepared = f"{table_path}/_prepared-{uuid.uuid4().hex}"
    df.write.parquet(prepared)
    if number is None:
        # Above every folder with a version's name, finished or not.
        fs, path = file_system(spark, table_path)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        number = 1 + max((int(name[2:]) for name in names if name.startswith("v=") and name[2:].isdigit()), default=-1)
    publish(spark, prepared, f"{table_path}/v={number}")
    return spark.read.schema(df.schema).parquet(f"{table_path}/v={number}")
