"""The trip ingest job: raw trip rows in, trip fact appended, audit written and checked.

One Spark job does the work: raw rows are tagged with their drop reason,
grouped on every input column (map-side combined, so copies are counted
before the shuffle), given their derived and stored columns, and the kept
rows are appended to the fact, partitioned by pickup month. The audit
counts are observed on that same job, in its final stage, where Spark
applies each task's counts once even when tasks are retried; no second pass
over the raw data is needed. The run refuses to finish when rows in != rows
out + rows dropped; otherwise the audit is written as a one-file CSV.

A run writes its trips to folders of its own and enters them in the fact's
manifest as its last step, so a run that stops earlier leaves no trips that
readers can see, and no trip id is given twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.constants import DROP_REASONS, NULL_REASONS, TRIP_FACT_SCHEMA
from meterline.functions.location import ZoneMap, zone_at
from meterline.operators import audit, cleaning
from meterline.operators.analytics import pickup_month
from meterline.plans.fact import add_run, create_fact_if_absent, new_run, read_fact, write_run
from meterline.plans.versions import path_exists

FACT_TABLE = "trip"
AUDIT_FILE = "transparency_log"
_FLAGS = ("flag_tip", "flag_vendor", "flag_rate", "flag_payment")
_OUTCOME_SCHEMA = "source_file string, reason string, copies long, " + ", ".join(f"{flag} boolean" for flag in _FLAGS)


class AuditMismatch(RuntimeError):
    """Rows in did not equal rows out plus rows dropped."""


@dataclass
class IngestResult:
    rows_in: int
    rows_out: int
    by_reason: dict = field(default_factory=dict)
    fields_nulled: dict = field(default_factory=dict)
    fact_path: str = ""
    audit_path: str = ""
    summary_path: str = ""
    max_trip_id: int | None = None
    by_file_path: str = ""
    run_path: str = ""
    raw_schema: T.StructType | None = None

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out

    def summary(self) -> dict:
        return {
            "rows_in": self.rows_in,
            "rows_out": self.rows_out,
            "rows_dropped": self.rows_dropped,
            "by_reason": dict(self.by_reason),
            "fields_nulled": dict(self.fields_nulled),
        }

    def audit_rows(self) -> list[tuple[str, str, int]]:
        """(category, reason, count) in audit-file order."""
        drops = sorted(self.by_reason.items(), key=lambda kv: -kv[1])
        nulls = sorted(self.fields_nulled.items(), key=lambda kv: -kv[1])
        return [("dropped_row", r, n) for r, n in drops] + [("nulled_field", r, n) for r, n in nulls]


def next_trip_id(spark: SparkSession, fact_path: str, summaries_path: str) -> int:
    """One above the greatest stored trip id (0 for an empty fact).

    Every run stores its highest id in its summary, so the answer comes from a
    few one-row files; only a fact without run summaries is scanned.
    """
    if path_exists(spark, summaries_path):
        row = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries_path).agg(F.max("max_trip_id")).first()
    else:
        row = read_fact(spark, fact_path).agg(F.max("trip_id")).first()
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def staged_rows(raw: DataFrame, borough_map: DataFrame | None, dedup: str = "rows", with_raw: bool = False) -> DataFrame:
    """Distinct raw rows with reason, copies, audit flags and every stored column; `with_raw` adds the row as it came."""
    rows = cleaning.copies(cleaning.tag_reasons(raw, note_nan=with_raw), dedup)
    if with_raw:
        rows = rows.withColumn(audit.RAW, F.struct(*cleaning.input_columns(rows)))
    return cleaning.derive_features(rows, borough_map)


def run_trip_ingest(
    spark: SparkSession,
    raw: DataFrame,
    borough_map: DataFrame | None,
    store_folder: str,
    audit_name: str = AUDIT_FILE,
    dedup: str = "rows",
    replace_files: bool = False,
) -> IngestResult:
    """Append the kept rows of `raw` to the fact under `store_folder` and write the audit CSV.

    With `replace_files`, `raw` is a new delivery of the files it names: all trips stored from them before, whatever
    their month, give way to the new ones in the same step. Loading a delivery again therefore changes nothing.

    `dedup` picks the duplicate-check strategy (see cleaning.copies): "rows" shuffles every
    row once; "hash" shuffles row hashes and then only the rows whose hash repeats.
    """
    fact_path = os.path.join(store_folder, FACT_TABLE)
    summaries = os.path.join(store_folder, audit_name + "_summary")
    create_fact_if_absent(spark, fact_path)
    base = next_trip_id(spark, fact_path, summaries)
    run_id = new_run()
    # One name for each file of the delivery, those whose rows are all dropped included.
    replaced = [r[0] for r in raw.select("source_file").distinct().collect()] if replace_files else []

    staged = staged_rows(raw, borough_map, dedup, with_raw=True)
    kept = F.col(cleaning.REASON).isNull()
    copies = F.col(cleaning.COPIES)
    metrics = [F.sum(copies).alias("rows_in"), F.sum(F.when(kept, 1).otherwise(0)).alias("rows_out")]
    for r in DROP_REASONS[:-1]:
        metrics.append(F.sum(F.when(F.col(cleaning.REASON) == r, copies).otherwise(0)).alias(r))
    metrics.append(F.sum(F.when(kept, copies - 1).otherwise(0)).alias("exact_duplicate"))
    for flag, r in zip(_FLAGS, NULL_REASONS):
        metrics.append(F.sum(F.when(kept & F.col(flag), 1).otherwise(0)).alias(r))
    # Surrogate ids above every stored id; the run's highest id is observed for the next run.
    with_ids = staged.withColumn("trip_id", F.when(kept, F.lit(base).cast("long") + F.monotonically_increasing_id()))
    metrics.append(F.max("trip_id").alias("max_trip_id"))
    obs = Observation("trip_ingest_audit")

    observed = with_ids.observe(obs, *metrics).withColumn("pickup_month", pickup_month())
    # Dropped rows have no month here, and so a folder of their own that the fact never names.
    out = audit.by_outcome(observed).select(
        *TRIP_FACT_SCHEMA.fieldNames(), "trip_id", "source_file", "pickup_month", *_FLAGS, cleaning.REASON, cleaning.COPIES,
        cleaning.COPIES_WITHOUT_NAN, cleaning.NAN_COLUMNS, audit.RAW,
    )
    write_run(out, fact_path, run_id)

    m = obs.get
    result = IngestResult(
        rows_in=int(m.get("rows_in") or 0),
        rows_out=int(m.get("rows_out") or 0),
        by_reason={r: int(m[r]) for r in DROP_REASONS if m.get(r)},
        fields_nulled={r: int(m[r]) for r in NULL_REASONS if m.get(r)},
        fact_path=fact_path,
        max_trip_id=None if m.get("max_trip_id") is None else int(m["max_trip_id"]),
    )
    if result.rows_in != result.rows_out + sum(result.by_reason.values()):
        raise AuditMismatch(f"rows in {result.rows_in} != rows out {result.rows_out} + drops {result.by_reason}")
    # Each run's audit goes to a folder of its own; earlier runs' audits stay as they are.
    result.audit_path = write_audit_csv(spark, result, os.path.join(store_folder, audit_name, f"run={run_id}"))
    result.summary_path = os.path.join(summaries, f"run={run_id}")
    write_summary(spark, result, result.summary_path)
    result.run_path, result.raw_schema = os.path.join(fact_path, f"run={run_id}"), raw.schema
    result.by_file_path = os.path.join(store_folder, audit_name + "_files", f"run={run_id}")
    written = spark.read.schema(_OUTCOME_SCHEMA).parquet(result.run_path)
    audit.audit_by_file(audit.stored_counts_by_file(written)).coalesce(1).write.parquet(result.by_file_path)
    add_run(spark, fact_path, run_id, replaced)
    return result


def run_coordinate_ingest(
    spark: SparkSession, raw: DataFrame, shapes: DataFrame, borough_map: DataFrame | None, store_folder: str
) -> tuple[IngestResult, DataFrame]:
    """Ingest trips that carry points (pickup_x, pickup_y, dropoff_x, dropoff_y, in the coordinates of the zone shapes) in
    place of zone ids, and tell how many points of each side lie in no zone.

    Each point is looked up once and the rows are stored with their zones, so that neither the count nor a repeated task
    looks it up again. Trips without a zone stay.
    """
    zones, folder = ZoneMap(shapes), os.path.join(store_folder, "_located", new_run())
    sides = {"pickup": "PULocationID", "dropoff": "DOLocationID"}
    found = {column: zone_at(zones, F.col(f"{side}_x"), F.col(f"{side}_y")) for side, column in sides.items()}
    lost = [F.col(f"{side}_x").isNotNull() & F.col(f"{side}_y").isNotNull() & F.col(column).isNull() for side, column in sides.items()]
    points = [f"{side}_{axis}" for side in sides for axis in "xy"]
    located = raw.withColumns(found).withColumns({f"{side}_lost": x for side, x in zip(sides, lost)}).drop(*points)
    located.write.parquet(folder)
    stored = spark.read.schema(located.schema).parquet(folder)
    outside = stored.agg(*(F.count_if(f"{side}_lost").alias(side) for side in sides)).unpivot([], list(sides), "side", "points")
    run = run_trip_ingest(spark, stored.drop(*(f"{side}_lost" for side in sides)), borough_map, store_folder)
    outside.coalesce(1).write.parquet(os.path.join(store_folder, "points_outside", os.path.basename(run.run_path)))
    return run, outside


def write_audit_csv(spark: SparkSession, result: IngestResult, folder: str) -> str:
    """Write the audit as the file `folder/transparency_log.csv` (header category,reason,count),
    dropped rows first, then nulled fields, each by count descending."""
    from meterline.operators.insights import csv_lines, write_lines

    rows = [(i, c, r, n) for i, (c, r, n) in enumerate(result.audit_rows())]
    df = spark.createDataFrame(rows, "pos int, category string, reason string, count long")
    lines = csv_lines(df.select("category", "reason", "count", "pos"), [F.asc("pos")])
    header = lines.select(
        "line_no",
        F.when(F.col("line_no") == 1, F.lit("category,reason,count")).otherwise(F.regexp_replace("line", r",[^,]*$", "")).alias("line"),
    )
    path = write_lines(header, folder, AUDIT_FILE + ".csv")
    if path is None:
        # A run that dropped and nulled nothing still gets its audit file: the header alone.
        path = write_lines(spark.createDataFrame([(1, "category,reason,count")], "line_no int, line string"), folder, AUDIT_FILE + ".csv")
    return path


SUMMARY_SCHEMA = (
    "rows_in long, rows_out long, rows_dropped long, by_reason map<string,long>, fields_nulled map<string,long>, "
    "max_trip_id long"
)
AUDIT_SCHEMA = "category string, reason string, count long"


def write_summary(spark: SparkSession, result: IngestResult, folder: str) -> None:
    """Store the run's one-row summary next to its audit file."""
    s = result.summary()
    row = [(s["rows_in"], s["rows_out"], s["rows_dropped"], s["by_reason"], s["fields_nulled"], result.max_trip_id)]
    spark.createDataFrame(row, SUMMARY_SCHEMA).coalesce(1).write.parquet(folder)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit CSV of a run, in file order."""
    return spark.read.schema(AUDIT_SCHEMA).option("header", True).csv(audit_path)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The one-row summary a run stored: rows in, out and dropped, drops by reason, fields nulled."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select(
        "rows_in", "rows_out", "rows_dropped", "by_reason", "fields_nulled"
    )


def read_rejected(spark: SparkSession, run: IngestResult) -> DataFrame:
    """The rows that a run dropped, as they came, each with its reason."""
    path = os.path.join(run.run_path, "pickup_month=__HIVE_DEFAULT_PARTITION__")
    schema = T.StructType(
        [T.StructField(cleaning.REASON, T.StringType())]
        + [T.StructField(name, T.LongType()) for name in (cleaning.COPIES, cleaning.COPIES_WITHOUT_NAN, cleaning.NAN_COLUMNS)]
        + [T.StructField(audit.RAW, run.raw_schema)]
    )
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return audit.dropped_rows(found)


def read_audit_by_file(spark: SparkSession, run: IngestResult) -> DataFrame:
    """What a run read, kept, dropped and nulled of each source file."""
    return spark.read.schema("source_file string, category string, reason string, count long").parquet(run.by_file_path)
