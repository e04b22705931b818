"""Audit of a trip ingest: rows dropped per rule, fields nulled per rule, per file and per run,
and the quarantine of dropped rows.

All counts come from one aggregate over the raw rows (group_copies): each
group is a distinct input row with its drop reason and number of copies, so
drops, duplicates and nulled fields are sums over groups, computed in one pass.
The ingest writes dropped rows beside its trips in the same job (by_outcome), so
the quarantine and the audit by file are read, not worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.constants import DROP_REASONS, NULL_REASONS
from meterline.operators import cleaning

#: The input row of a dropped row, in one column.
RAW = "__row_raw"

_FLAG_REASON = {
    "flag_tip": "implausible_tip_pct",
    "flag_vendor": "unknown_vendor_id",
    "flag_rate": "unknown_rate_code_id",
    "flag_payment": "unknown_payment_type_id",
}


def audited_groups(raw: DataFrame, borough_map: DataFrame | None = None) -> DataFrame:
    """Distinct raw rows with reason, copies and the nulled-field flags of kept rows."""
    groups = cleaning.group_copies(cleaning.tag_reasons(raw))
    return cleaning.derive_features(groups, borough_map)


def counts_by_file(groups: DataFrame) -> DataFrame:
    """(source_file, category, reason, count) for every rule, zero counts included,
    plus the file's rows_in and rows_out under category `total`."""
    kept = F.col(cleaning.REASON).isNull()
    copies = F.col(cleaning.COPIES)
    aggs = [F.sum(copies).alias("rows_in"), F.sum(F.when(kept, 1).otherwise(0)).alias("rows_out")]
    for r in DROP_REASONS[:-1]:
        aggs.append(F.sum(F.when(F.col(cleaning.REASON) == r, copies).otherwise(0)).alias(r))
    aggs.append(F.sum(F.when(kept, copies - 1).otherwise(0)).alias("exact_duplicate"))
    for flag, r in _FLAG_REASON.items():
        aggs.append(F.sum(F.when(kept & F.col(flag), 1).otherwise(0)).alias(r))
    return _one_row_each(groups.groupBy("source_file").agg(*aggs))


def _one_row_each(per_file: DataFrame) -> DataFrame:
    """The counts of a file, a column each, as (source_file, category, reason, count)."""
    names = [("total", n) for n in ("rows_in", "rows_out")] + [("dropped_row", r) for r in DROP_REASONS] + [("nulled_field", r) for r in NULL_REASONS]
    entries = [F.struct(F.lit(category).alias("category"), F.lit(n).alias("reason"), F.col(n).cast("long").alias("count")) for category, n in names]
    return per_file.select("source_file", F.explode(F.array(*entries)).alias("e")).select("source_file", "e.*")


def by_outcome(staged: DataFrame) -> DataFrame:
    """Kept trips and dropped rows side by side, from distinct rows with their reason and copies.

    A dropped row has its reason, the number of its copies and the row as it came (RAW); a trip has nulls there. A trip
    with further copies appears a second time, for these.
    """
    kept, copies, trip = F.col(cleaning.REASON).isNull(), F.col(cleaning.COPIES), F.col("_trip")
    outcomes = F.when(~kept, F.array(F.lit(False))).when(copies > 1, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    one = kept.cast("long")
    of_dropped = {
        cleaning.REASON: F.coalesce(cleaning.REASON, F.lit("exact_duplicate")),
        cleaning.COPIES: copies - one,
        cleaning.COPIES_WITHOUT_NAN: F.greatest(F.col(cleaning.COPIES_WITHOUT_NAN) - one, F.lit(0)),
        cleaning.NAN_COLUMNS: F.col(cleaning.NAN_COLUMNS),
        RAW: F.col(RAW),
    }
    rows = staged.withColumn("_trip", F.explode(outcomes))
    return rows.withColumns({name: F.when(~trip, value) for name, value in of_dropped.items()}).withColumn(
        "pickup_month", F.when(trip, F.col("pickup_month"))
    ).drop("_trip")


def stored_counts_by_file(written: DataFrame) -> DataFrame:
    """counts_by_file of what by_outcome told apart. Only names, reasons and flags are read."""
    reason, copies = F.col(cleaning.REASON), F.coalesce(cleaning.COPIES, F.lit(1))
    aggs = [F.sum(copies).alias("rows_in"), F.count_if(reason.isNull()).alias("rows_out")]
    aggs += [F.sum(F.when(reason == r, copies).otherwise(0)).alias(r) for r in DROP_REASONS]
    aggs += [F.count_if(reason.isNull() & F.col(flag)).alias(r) for flag, r in _FLAG_REASON.items()]
    return _one_row_each(written.groupBy("source_file").agg(*aggs))


def audit_by_file(counts: DataFrame) -> DataFrame:
    """Per source file: rows_in, rows_out, and every drop or null reason with a count above zero."""
    return counts.filter((F.col("category") == "total") | (F.col("count") > 0)).orderBy("source_file", "category", "reason")


def audit_log(groups: DataFrame) -> DataFrame:
    """(category, reason, count) of a run, counts above zero, in audit-file order:
    dropped_row first, then nulled_field, each by count descending."""
    c = counts_by_file(groups).filter(F.col("category") != "total")
    return (
        c.groupBy("category", "reason")
        .agg(F.sum("count").cast("long").alias("count"))
        .filter(F.col("count") > 0)
        .orderBy(F.when(F.col("category") == "dropped_row", 0).otherwise(1), F.desc("count"), "reason")
    )


def audit_summary(groups: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out, rows_dropped, by_reason and fields_nulled maps (counts above zero)."""
    c = counts_by_file(groups).groupBy("category", "reason").agg(F.sum("count").cast("long").alias("count"))

    def total(name):
        return F.sum(F.when((F.col("category") == "total") & (F.col("reason") == name), F.col("count"))).cast("long")

    def as_map(category):
        picked = F.collect_list(
            F.when((F.col("category") == category) & (F.col("count") > 0), F.struct(F.col("reason"), F.col("count")))
        )
        return F.map_from_entries(F.array_sort(picked))

    return c.agg(
        F.coalesce(total("rows_in"), F.lit(0)).alias("rows_in"),
        F.coalesce(total("rows_out"), F.lit(0)).alias("rows_out"),
        as_map("dropped_row").alias("by_reason"),
        as_map("nulled_field").alias("fields_nulled"),
    ).select("rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"), "by_reason", "fields_nulled")


def dropped_rows(written: DataFrame) -> DataFrame:
    """Every dropped input row, as it came, with the single reason that removed it, from what by_outcome told apart.

    Rows that came many times are counted out in two steps, so that no task holds all copies at once.
    """
    step, copies = 10_000, F.col(cleaning.COPIES)
    some = written.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / step))))
    one = some.withColumn("_copy", F.explode(F.sequence(F.col("_block") * step, F.least(copies, (F.col("_block") + 1) * step) - 1)))
    schema, columns = written.schema[RAW].dataType, []
    places = {name: 1 << i for i, name in enumerate(cleaning.floating(schema))}
    for name in schema.fieldNames():
        value = F.col(f"{RAW}.{name}")
        if name in places:
            was_nan = (F.col("_copy") >= F.col(cleaning.COPIES_WITHOUT_NAN)) & (F.col(cleaning.NAN_COLUMNS).bitwiseAND(places[name]) != 0)
            value = F.when(was_nan, F.lit(float("nan"))).otherwise(value)
        columns.append(value.alias(name))
    return one.select(*columns, cleaning.REASON)


def source_file_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source file in name order: input rows, kept rows, least and greatest kept pickup.

    Input rows come from the raw files (only source_file is read); the rest from
    the stored fact's lineage column. Both sides shrink to one row per file
    before they meet.
    """
    rows_in = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in"))
    kept = fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.min("pickup_datetime").alias("pickup_min"),
        F.max("pickup_datetime").alias("pickup_max"),
    )
    return (
        rows_in.join(kept, "source_file", "left")
        .select(
            "source_file",
            F.col("rows_in").cast("long"),
            F.coalesce(F.col("rows_out"), F.lit(0)).cast("long").alias("rows_out"),
            "pickup_min",
            "pickup_max",
        )
        .orderBy("source_file")
    )


def zone_orphans(kept: DataFrame, listing: DataFrame) -> DataFrame:
    """Kept trips whose non-null pickup or dropoff zone id is not in the zone dimension,
    with the failing side (pickup, dropoff or both)."""
    from meterline.session import bounded_broadcast

    ids = bounded_broadcast(listing.select("location_id"))
    pu = ids.select(F.col("location_id").alias("_pu_known"))
    do = ids.select(F.col("location_id").alias("_do_known"))
    j = kept.join(pu, kept["pu_location_id"] == pu["_pu_known"], "left").join(do, kept["do_location_id"] == do["_do_known"], "left")
    pu_bad = F.col("pu_location_id").isNotNull() & F.col("_pu_known").isNull()
    do_bad = F.col("do_location_id").isNotNull() & F.col("_do_known").isNull()
    side = F.when(pu_bad & do_bad, "both").when(pu_bad, "pickup").when(do_bad, "dropoff")
    return j.filter(pu_bad | do_bad).select(*kept.columns, side.alias("side"))


def quarantine_orphans(kept: DataFrame, listing: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the orphans to `target`/trips and their number by side to `target`/counts; returns both as stored.

    A side without orphans has a count of 0.
    """
    spark = kept.sparkSession
    zone_orphans(kept, listing).write.parquet(f"{target}/trips")
    orphans = spark.read.parquet(f"{target}/trips")
    sides = ("pickup", "dropoff", "both")
    numbers = orphans.agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    numbers.unpivot([], list(sides), "side", "trips").write.parquet(f"{target}/counts")
    return orphans, spark.read.parquet(f"{target}/counts")
