"""Trip cleaning: ordered drop rules, duplicate removal, derived features, code nulling, storage cast.

Each raw row gets at most one drop reason, the first rule that fires, as one
CASE expression: no rule sees rows an earlier rule dropped. Duplicates are
judged among the rows that pass the rules, on every input column, with null
equal to null. A single aggregate over the input columns yields both the
surviving rows and how many copies each stood for, so the audit needs no
second pass over the raw data. The aggregate combines map-side, so a row
repeated a billion times is reduced before it reaches the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import is_true, nan_to_null, to_storage
from meterline.functions.constants import (
    MAX_DURATION_SEC,
    MAX_FARE,
    MAX_SPEED_MPH,
    MAX_TIP_PCT,
    MAX_TRIP_DISTANCE_MI,
    MIN_DURATION_SEC,
    PAYMENT_TYPES,
    RATE_CODES,
    TRIP_FACT_SCHEMA,
    VENDORS,
)
from meterline.sources.trips import check_required_columns

REASON = "reason"
COPIES = "copies"
ROW_ID_PREFIX = "__row_"
#: Which columns of a row hold NaN (a bit for each), and how many copies of a row hold none. NaN and null count as equal when
#: rows are compared; these columns let dropped rows be told as they came.
NAN_COLUMNS, COPIES_WITHOUT_NAN = "__row_nan", "__row_without_nan"
#: A trip's duration in microseconds, while the rules look at it.
_DURATION = "__row_micros"


def input_columns(raw: DataFrame) -> list[str]:
    """Columns that take part in duplicate detection: every input column but internal row ids."""
    return [c for c in raw.columns if not c.startswith(ROW_ID_PREFIX) and c not in (REASON, COPIES)]


def folded_columns(df: DataFrame, names: list[str] | None = None) -> list[Column]:
    """The columns with NaN turned to null in floating ones (a missing value, however written)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in names or df.columns:
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return out


def fold_nan(raw: DataFrame) -> DataFrame:
    """NaN becomes null in every floating column."""
    return raw.select(*folded_columns(raw))


def duration_micros(pickup: Column, dropoff: Column) -> Column:
    """Exact dropoff minus pickup in microseconds (no truncation to whole seconds)."""
    return F.timestamp_diff("MICROSECOND", pickup, dropoff)


def drop_reason() -> Column:
    """First failing rule of a raw row with its duration, or null when the row passes them all.

    A null or NaN value never fails a range rule (NaN is folded to null first).
    """
    p = F.col("tpep_pickup_datetime")
    d = F.col("tpep_dropoff_datetime")
    us = F.col(_DURATION)
    dist = nan_to_null("trip_distance")
    fare = nan_to_null("fare_amount")
    whole_sec = F.floor(us / F.lit(1_000_000))
    speed = F.try_divide(dist, whole_sec / F.lit(3600.0))
    return (
        F.when(p.isNull() | d.isNull(), F.lit("null_or_unparseable_timestamp"))
        .when(
            (us < F.lit(MIN_DURATION_SEC * 1_000_000)) | (us > F.lit(MAX_DURATION_SEC * 1_000_000)),
            F.lit("duration_out_of_range"),
        )
        .when(is_true((dist <= 0) | (dist > MAX_TRIP_DISTANCE_MI)), F.lit("distance_out_of_range"))
        .when(is_true(speed > MAX_SPEED_MPH), F.lit("implausible_speed"))
        .when(is_true((fare < 0) | (fare > MAX_FARE)), F.lit("fare_out_of_range"))
    )


def floating(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def tag_reasons(raw: DataFrame, note_nan: bool = False) -> DataFrame:
    """Raw rows (NaN folded to null) with the drop reason of the rules, null for survivors.

    With `note_nan`, NAN_COLUMNS tells where NaN stood."""
    check_required_columns(raw)
    if note_nan:
        bits = (F.when(F.isnan(name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(floating(raw.schema)))
        raw = raw.withColumn(NAN_COLUMNS, reduce(lambda a, b: a + b, bits, F.lit(0)).cast("long"))
    # Several rules need the duration. In a column of its own it is worked out once for each row.
    duration = duration_micros(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return fold_nan(raw).withColumn(_DURATION, duration).withColumn(REASON, drop_reason()).drop(_DURATION)


def copy_counts(tagged: DataFrame) -> list[Column]:
    """What is told of the copies of a row: their number and, where it was noted, how many hold NaN and in which columns."""
    counts = [F.count(F.lit(1)).alias(COPIES)]
    if NAN_COLUMNS in tagged.columns:
        counts += [F.count_if(F.col(NAN_COLUMNS) == 0).alias(COPIES_WITHOUT_NAN), F.max(NAN_COLUMNS).alias(NAN_COLUMNS)]
    return counts


def group_copies(tagged: DataFrame) -> DataFrame:
    """One row per distinct input row with its reason and number of copies.

    Rows with a reason stand for `copies` dropped rows; survivors stand for one
    kept row and `copies - 1` exact duplicates.
    """
    keys = input_columns(tagged)
    return tagged.groupBy(*keys, REASON).agg(*copy_counts(tagged))


def group_copies_by_hash(tagged: DataFrame) -> DataFrame:
    """The result of group_copies, shuffling whole rows only for rows that may repeat.

    A first, light job counts a 64-bit hash of every surviving row's input
    columns (one long per row crosses the shuffle, combined map-side) and
    stores the hashes seen more than once. Rows whose hash is unique pass
    through with one copy and no shuffle; dropped rows count one each; only
    rows with a repeated hash are grouped on all their columns, which keeps
    the result exact when two different rows share a hash. Dropped rows are
    not grouped (each counts once), which leaves every sum of copies as in
    group_copies. The repeated hashes are joined back however many there are;
    adaptive execution broadcasts them when they are small.
    """
    from meterline.session import checkpoint_folder

    keys = input_columns(tagged)
    checkpoint_folder(tagged.sparkSession)
    # Dropped rows have a hash too, so that a shuffled join spreads them as well.
    hashed = tagged.withColumn("_h", F.xxhash64(*keys))
    repeated = (
        hashed.filter(F.col(REASON).isNull())
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("_h", F.lit(True).alias("_repeated"))
        .checkpoint(eager=True)
    )
    marked = hashed.join(repeated, "_h", "left")
    noted = []
    if NAN_COLUMNS in tagged.columns:
        noted = [(F.col(NAN_COLUMNS) == 0).cast("long").alias(COPIES_WITHOUT_NAN), F.col(NAN_COLUMNS)]
    single = marked.filter(F.col("_repeated").isNull()).select(*keys, REASON, F.lit(1).cast("long").alias(COPIES), *noted)
    multi = marked.filter(F.col("_repeated")).groupBy(*keys, REASON).agg(*copy_counts(tagged))
    return single.unionByName(multi)


def copies(tagged: DataFrame, dedup: str = "rows") -> DataFrame:
    """Distinct rows with reason and copies, by the chosen strategy: "rows" groups whole rows in
    one aggregate (one shuffle of every row); "hash" first finds the repeated row hashes and
    groups only those rows (two light passes, for inputs where shuffling whole rows dominates)."""
    if dedup == "hash":
        return group_copies_by_hash(tagged)
    if dedup != "rows":
        raise ValueError("dedup must be 'rows' or 'hash'")
    return group_copies(tagged)


def surviving_rows(tagged: DataFrame, dedup: str = "rows") -> DataFrame:
    """Distinct rows that pass every rule, each with its copy count."""
    return copies(tagged.filter(F.col(REASON).isNull()), dedup)


def derive_features(kept: DataFrame, borough_map: DataFrame | None) -> DataFrame:
    """Stored columns of the fact from surviving raw rows, plus audit flags.

    `borough_map` (location_id, borough) is the zone to borough-name map of the
    zone dimension; both sides of a trip look it up. It is small and bounded by
    the number of zones, and is joined as the caller decides (see join_boroughs).
    The flags `flag_tip`, `flag_vendor`, `flag_rate`, `flag_payment` tell which
    fields were nulled, for the audit.
    """
    p = F.col("tpep_pickup_datetime")
    d = F.col("tpep_dropoff_datetime")
    us = duration_micros(p, d)
    dur = F.floor(us / F.lit(1_000_000)).cast("long")
    dist = F.col("trip_distance")
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    pay = F.col("payment_type")

    tip_pct = F.when(pay == 1, F.try_divide(tip, F.when(fare != 0, fare)) * F.lit(100.0))
    bad_tip = tip_pct.isNotNull() & ((tip_pct < 0) | (tip_pct > MAX_TIP_PCT))
    fare_per_mile = F.try_divide(fare, dist)
    fare_per_mile = F.when(~F.isnan(fare_per_mile) & (F.abs(fare_per_mile) != F.lit(float("inf"))), fare_per_mile)

    def code(c: str, domain) -> tuple[Column, Column]:
        v = F.col(c)
        ok = v.isin(*[float(k) for k in domain])
        return F.when(ok, v), v.isNotNull() & ~ok

    vendor, bad_vendor = code("VendorID", VENDORS)
    rate, bad_rate = code("RatecodeID", RATE_CODES)
    payment, bad_payment = code("payment_type", PAYMENT_TYPES)

    if "store_and_fwd_flag" in kept.columns:
        flag = F.when(F.col("store_and_fwd_flag") == "Y", F.lit(True)).when(
            F.col("store_and_fwd_flag") == "N", F.lit(False)
        )
    else:
        flag = F.lit(False)

    def optional(name: str) -> Column:
        return F.col(name) if name in kept.columns else F.lit(None).cast("double")

    dow = (F.weekday(p)).cast("short")
    out = kept.select(
        "*",
        vendor.alias("_vendor"),
        rate.alias("_rate"),
        payment.alias("_payment"),
        dur.alias("_dur"),
        F.try_divide(dist, dur / F.lit(3600.0)).alias("_speed"),
        fare_per_mile.alias("_fpm"),
        F.when(~bad_tip, tip_pct).alias("_tip_pct"),
        flag.alias("_flag"),
        dow.alias("_dow"),
        bad_tip.alias("flag_tip"),
        bad_vendor.alias("flag_vendor"),
        bad_rate.alias("flag_rate"),
        bad_payment.alias("flag_payment"),
    )
    if borough_map is not None:
        out = join_boroughs(out, borough_map, "PULocationID", "DOLocationID")
        inter = F.coalesce(
            F.col("_pu_borough").isNotNull()
            & F.col("_do_borough").isNotNull()
            & (F.col("_pu_borough") != F.col("_do_borough")),
            F.lit(False),
        )
    else:
        inter = F.lit(False)

    types = {f.name: f.dataType for f in TRIP_FACT_SCHEMA.fields}
    stored = {
        "vendor_id": F.col("_vendor"),
        "pickup_datetime": p,
        "dropoff_datetime": d,
        "passenger_count": optional("passenger_count"),
        "trip_distance": dist,
        "rate_code_id": F.col("_rate"),
        "store_and_fwd_flag": F.col("_flag"),
        "pu_location_id": F.col("PULocationID"),
        "do_location_id": F.col("DOLocationID"),
        "payment_type_id": F.col("_payment"),
        "fare_amount": fare,
        "extra": optional("extra"),
        "mta_tax": optional("mta_tax"),
        "tip_amount": tip,
        "tolls_amount": optional("tolls_amount"),
        "improvement_surcharge": optional("improvement_surcharge"),
        "total_amount": optional("total_amount"),
        "congestion_surcharge": optional("congestion_surcharge"),
        "trip_duration_sec": F.col("_dur"),
        "avg_speed_mph": F.col("_speed"),
        "fare_per_mile": F.col("_fpm"),
        "tip_pct": F.col("_tip_pct"),
        "pickup_hour": F.hour(p),
        "pickup_dow": F.col("_dow"),
        "is_weekend": F.col("_dow") >= 5,
        "is_inter_borough": inter,
    }
    passthrough = [F.col(c) for c in ("source_file", COPIES, REASON) if c in kept.columns]
    passthrough += [F.col(c) for c in kept.columns if c.startswith(ROW_ID_PREFIX)]
    return out.select(
        *[to_storage(expr, types[name]).alias(name) for name, expr in stored.items()],
        *passthrough,
        "flag_tip",
        "flag_vendor",
        "flag_rate",
        "flag_payment",
    )


def join_boroughs(trips: DataFrame, borough_map: DataFrame, pu_col: str, do_col: str) -> DataFrame:
    """Attach the pickup and dropoff borough names (`_pu_borough`, `_do_borough`).

    The map has one row per zone id, so it is broadcast when small (bounded_broadcast
    checks the size before hinting); a null id finds no row.
    """
    from meterline.session import bounded_broadcast

    small = bounded_broadcast(borough_map.select("location_id", "borough"))
    pu = small.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("_pu_borough"))
    do = small.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("_do_borough"))
    return (
        trips.join(pu, trips[pu_col] == pu["_pu_id"], "left")
        .join(do, trips[do_col] == do["_do_id"], "left")
        .drop("_pu_id", "_do_id")
    )


def clean_trips(raw: DataFrame, borough_map: DataFrame | None) -> DataFrame:
    """Rows kept by the ingest rules, as stored: the 26 columns of the trip fact."""
    kept = surviving_rows(tag_reasons(raw))
    return derive_features(kept, borough_map).select(*TRIP_FACT_SCHEMA.fieldNames())
