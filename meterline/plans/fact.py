"""The stored trip fact: folders of trips, and a manifest that says which of them count.

Loads only ever add folders, one for each run and pickup month. What readers see is decided by the newest version of the
manifest, which changes in one step: a load's trips appear together, a re-delivered file replaces its earlier trips, and
compaction swaps many small files for few, while whoever reads the older version goes on undisturbed. A load that stops
early leaves a folder that no manifest names.

A replaced file's earlier trips are not rewritten. The manifest notes for their folders that the file no longer counts,
and readers leave it out; compaction then removes these trips for good.

Tables derived from the fact file by file can be kept in the same way; the functions then take their schema, which has
source_file and pickup_month as well.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.constants import TRIP_FACT_SCHEMA
from meterline.plans.versions import AlreadyThere, file_system, read_latest, versions, write_next

# The stored fact on disk: the 26 columns, the surrogate id, the file that a trip came from, and the month partition.
STORED_FACT_SCHEMA = T.StructType(
    TRIP_FACT_SCHEMA.fields
    + [
        T.StructField("trip_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("pickup_month", T.DateType()),
    ]
)
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "run string, month string, source_files array<string>, replaced array<string>"

#: Size that compaction gives data files.
FILE_BYTES = 128 << 20


class Part(NamedTuple):
    """One folder of the fact: the trips of a run that began in a month."""

    run: str
    month: str
    source_files: tuple[str, ...]
    replaced: tuple[str, ...] = ()  # files whose trips in this folder no longer count

    @property
    def folder(self) -> str:
        return f"run={self.run}/pickup_month={self.month}"


def create_fact_if_absent(spark: SparkSession, fact_path: str) -> None:
    fs, path = file_system(spark, fact_path)
    if not fs.exists(path):
        fs.mkdirs(path)


def parts(spark: SparkSession, fact_path: str) -> list[Part]:
    """The folders that count now. Their number grows with loads and months, not with trips, and compaction lowers it."""
    rows = read_latest(spark, os.path.join(fact_path, MANIFEST), spark.createDataFrame([], MANIFEST_SCHEMA)).collect()
    return [Part(r.run, r.month, tuple(r.source_files), tuple(r.replaced)) for r in rows]


def change_parts(spark: SparkSession, fact_path: str, change: Callable[[list[Part]], Iterable[Part]]) -> None:
    """Publish the next manifest. When another writer was faster, `change` is applied to what that one left."""
    path = os.path.join(fact_path, MANIFEST)
    while True:
        number = (versions(spark, path) or [-1])[-1] + 1
        rows = [tuple(map(lambda x: list(x) if isinstance(x, tuple) else x, part)) for part in change(parts(spark, fact_path))]
        try:
            write_next(spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), path, number)
            return
        except AlreadyThere:
            if number not in versions(spark, path):
                raise


def new_run() -> str:
    return uuid.uuid4().hex


def write_run(trips: DataFrame, fact_path: str, run: str) -> None:
    """Write trips to a folder that no manifest names yet. Rows sorted by pickup inside each month's files let row-group
    statistics skip most of a month."""
    by_time = trips.sortWithinPartitions("pickup_month", "pickup_datetime")
    by_time.write.partitionBy("pickup_month").parquet(os.path.join(fact_path, f"run={run}"))


def parts_of(spark: SparkSession, fact_path: str, run: str, schema: T.StructType = STORED_FACT_SCHEMA) -> list[Part]:
    """The folders that a run wrote, with the files that their trips came from. Only the file names are read."""
    written = spark.read.schema(schema).parquet(os.path.join(fact_path, f"run={run}"))
    by_month = written.where("pickup_month IS NOT NULL").groupBy("pickup_month").agg(F.sort_array(F.collect_set(F.coalesce("source_file", F.lit("")))).alias("files"))
    return [Part(run, str(r.pickup_month), tuple(r.files)) for r in by_month.collect()]


def add_run(spark: SparkSession, fact_path: str, run: str, replaced: Iterable[str] = (), schema: T.StructType = STORED_FACT_SCHEMA) -> None:
    """Let a run's trips count, and those that were stored from the `replaced` files before no longer, in one step."""
    added, gone = parts_of(spark, fact_path, run, schema), set(replaced)

    def change(now: list[Part]) -> list[Part]:
        marked = [p._replace(replaced=tuple(sorted({*p.replaced, *gone.intersection(p.source_files)}))) for p in now]
        return [p for p in marked if not p.source_files or set(p.source_files) - set(p.replaced)] + added

    change_parts(spark, fact_path, change)


def read_parts(spark: SparkSession, fact_path: str, chosen: list[Part], schema: T.StructType = STORED_FACT_SCHEMA) -> DataFrame:
    """The trips of some folders that count, without those of replaced files."""
    if not chosen:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).option("basePath", fact_path)
    trips = reader.parquet(*(os.path.join(fact_path, part.folder) for part in chosen))
    without = [
        (F.col("run") == p.run) & (F.col("pickup_month") == F.lit(p.month).cast("date")) & F.col("source_file").isin(*p.replaced)
        for p in chosen if p.replaced
    ]
    if without:
        trips = trips.where(~F.coalesce(reduce(lambda a, b: a | b, without), F.lit(False)))
    return trips.select(*schema.fieldNames())


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The trips that count now: 26 columns, trip_id, source_file and the pickup_month partition column."""
    return read_parts(spark, fact_path, parts(spark, fact_path))


def month_files(spark: SparkSession, fact_path: str, chosen: list[Part]) -> dict[str, tuple[int, int]]:
    """Number and total size of the data files of each month."""
    found: dict[str, tuple[int, int]] = {}
    for part in chosen:
        fs, path = file_system(spark, os.path.join(fact_path, part.folder))
        sizes = [s.getLen() for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet")]
        had = found.get(part.month, (0, 0))
        found[part.month] = had[0] + len(sizes), had[1] + sum(sizes)
    return found


def needs_merging(files: int, size: int, file_bytes: int) -> bool:
    return files > (1 if size <= file_bytes else 1 + 2 * size // file_bytes)


def compact(spark: SparkSession, fact_path: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the data files of months that have more than their size calls for, and return these months.

    The trips of replaced files are left behind. Each month is read once and written in files of about `file_bytes`;
    a month that is in order is not touched, so a second run does nothing. Readers see the old files until the new ones
    are complete. A load in between is kept: only if it replaced trips that were just merged does the run stop, having
    changed nothing.
    """
    before = parts(spark, fact_path)
    stored = month_files(spark, fact_path, before)
    months = {p.month for p in before if p.replaced} | {m for m, (n, size) in stored.items() if needs_merging(n, size, file_bytes)}
    old = [p for p in before if p.month in months]
    added, todo, source, sizes = [], months, old, stored
    while todo:
        run, first, plan = new_run(), 0, []
        for month in sorted(todo):
            count = max(1, sizes[month][1] // file_bytes)
            plan.append((month, first, count))
            first += count
        # One task writes each file; the trips of a month are dealt out by their ids.
        plan = spark.createDataFrame(plan, "month string, first int, files int").withColumn("pickup_month", F.col("month").cast("date"))
        trips = read_parts(spark, fact_path, source).join(F.broadcast(plan), "pickup_month")
        dealt = trips.repartitionById(first, (F.col("first") + F.pmod(F.xxhash64("trip_id"), F.col("files"))).cast("int"))
        write_run(dealt.select(*STORED_FACT_SCHEMA.fieldNames()), fact_path, run)
        written = parts_of(spark, fact_path, run)
        sizes = month_files(spark, fact_path, written)
        # Merged files are smaller than many little ones; a month that now fits into fewer files is merged once more.
        todo = {m for m, (n, size) in sizes.items() if needs_merging(n, size, file_bytes)}
        added += [p for p in written if p.month not in todo]
        source = [p for p in written if p.month in todo]

    def change(now: list[Part]) -> list[Part]:
        if not set(old) <= set(now):
            raise RuntimeError("trips were replaced while they were merged; run the compaction again")
        return [p for p in now if p not in old] + added

    if old:
        change_parts(spark, fact_path, change)
    return sorted(months)
