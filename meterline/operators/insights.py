"""Dashboard tables derived from the aggregated reports: insight cards, map colouring and
legend, value formatting, flow styling and arcs, window presets, CSV and JSON exports.

They work on already-reduced results (24 hours, one row per zone, top flows),
so the few un-partitioned windows here order at most a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import csv_field, js_round, minute_text, shortest_text
from meterline.functions.constants import ZONE_METRICS


def _check_metric(metric: str) -> None:
    if metric not in ZONE_METRICS:
        raise ValueError(f"metric must be one of {', '.join(ZONE_METRICS)}")


def top_zones_by_metric(zones: DataFrame, metric: str = "trips", n: int = 10) -> DataFrame:
    """The n by-zone rows with the highest metric (null as 0), ties in by-zone order;
    rank, location_id, label (zone, else the id) and value."""
    _check_metric(metric)
    order = [F.coalesce(F.col(metric).cast("double"), F.lit(0.0)).desc(), F.desc("trips"), F.asc("location_id")]
    top = zones.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "location_id",
        F.coalesce(F.col("zone"), F.col("location_id").cast("string")).alias("label"),
        F.col(metric).cast("double").alias("value"),
    ).orderBy("rank")


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Smallest hour with the most trips, its trips, and how far above the mean hour (percent)."""
    agg = hourly.agg(
        F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour"))).alias("best"),
        F.sum("trips").alias("total"),
        F.count(F.lit(1)).alias("hours"),
    ).filter(F.col("hours") > 0)
    mean = F.col("total") / F.col("hours")
    return agg.select(
        (-F.col("best.neg_hour")).cast("short").alias("pickup_hour"),
        F.col("best.trips").alias("trips"),
        js_round((F.col("best.trips") / mean - F.lit(1.0)) * F.lit(100.0)).alias("lift_percent"),
    )


def zone_label(zone: Column, location_id: Column, borough: Column) -> Column:
    base = F.coalesce(zone, F.concat(F.lit("Zone "), location_id.cast("string")))
    return F.when(borough.isNotNull(), F.concat(base, F.lit(" ("), borough, F.lit(")"))).otherwise(base)


def top_zone(zones: DataFrame) -> DataFrame:
    """Busiest zone (smallest id among ties) with its share of all zone-matched pickups."""
    agg = zones.agg(
        F.max(F.struct(F.col("trips"), (-F.col("location_id")).alias("neg_id"), F.col("zone"), F.col("borough"))).alias("best"),
        F.sum("trips").alias("total"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 0)
    share = exact_fixed(F.col("best.trips") / F.col("total") * F.lit(100.0), 1)
    return agg.select(
        (-F.col("best.neg_id")).cast("int").alias("location_id"),
        zone_label(F.col("best.zone"), -F.col("best.neg_id"), F.col("best.borough")).alias("label"),
        F.col("best.trips").alias("trips"),
        share.alias("share_percent"),
    )


def corridor(flows: DataFrame) -> DataFrame:
    """The first row of the top flows, with a 'Zone a → Zone b' label."""
    first = flows.orderBy(F.desc("trips"), "pu_location_id", "do_location_id").limit(1)
    return first.select(
        "pu_location_id",
        "do_location_id",
        "trips",
        F.concat(F.lit("Zone "), F.col("pu_location_id").cast("string"), F.lit(" → Zone "), F.col("do_location_id").cast("string")).alias("label"),
    )


def concentration(zones: DataFrame, n: int = 10) -> DataFrame:
    """Share (whole percent) of zone-matched pickups in the n busiest zones."""
    ranked = zones.select("trips", F.row_number().over(Window.orderBy(F.desc("trips"), "location_id")).alias("r"))
    agg = ranked.agg(
        F.sum(F.when(F.col("r") <= n, F.col("trips")).otherwise(0)).cast("long").alias("top10_trips"),
        F.sum("trips").cast("long").alias("total_trips"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 0)
    return agg.select(
        "top10_trips",
        "total_trips",
        js_round(F.col("top10_trips") / F.col("total_trips") * F.lit(100.0)).alias("concentration_percent"),
    )


def grouped(n: Column) -> Column:
    """Integer with comma thousands separators (1,234)."""
    return F.format_number(n.cast("long"), 0)


def insight_cards(hourly: DataFrame, zones: DataFrame, flows: DataFrame, show_flows: bool = True) -> DataFrame:
    """The dashboard's insight cards in order: position, label, value, caption."""
    cards = [
        peak_hour(hourly).select(
            F.lit(1).alias("prio"),
            F.lit("Peak hour").alias("label"),
            F.concat(F.lpad(F.col("pickup_hour").cast("string"), 2, "0"), F.lit(":00")).alias("value"),
            F.concat(grouped(F.col("trips")), F.lit(" trips, "), F.col("lift_percent").cast("string"), F.lit("% above the average hour in this window.")).alias("caption"),
        ),
        top_zone(zones).select(
            F.lit(2).alias("prio"),
            F.lit("Top pickup zone").alias("label"),
            F.col("label").alias("value"),
            F.concat(grouped(F.col("trips")), F.lit(" trips, "), F.col("share_percent"), F.lit("% of all pickups in this window.")).alias("caption"),
        ),
    ]
    if show_flows:
        cards.append(
            corridor(flows).select(
                F.lit(3).alias("prio"),
                F.lit("Busiest corridor").alias("label"),
                F.col("label").alias("value"),
                F.concat(grouped(F.col("trips")), F.lit(" trips on this single OD pair, drawn as the brightest arc on the map.")).alias("caption"),
            )
        )
    cards.append(
        concentration(zones).select(
            F.lit(4).alias("prio"),
            F.lit("Demand concentration").alias("label"),
            F.lit("Top 10 zones").alias("value"),
            F.concat(
                F.lit("account for "),
                F.col("concentration_percent").cast("string"),
                F.lit('% of all pickups, demand is heavily clustered. Toggle "Show top flows" for the corridor view.'),
            ).alias("caption"),
        )
    )
    spark = hourly.sparkSession
    fallback = spark.createDataFrame(
        [(9, "No data", "Apply a filter", "Pick a date range that overlaps the loaded months, then click Apply.")],
        "prio int, label string, value string, caption string",
    )
    allrows = cards[0]
    for c in cards[1:]:
        allrows = allrows.unionByName(c)
    allrows = allrows.unionByName(fallback)
    w = Window.orderBy("prio")
    has_corridor = F.max(F.when(F.col("prio") == 3, 1).otherwise(0)).over(Window.partitionBy())
    real = F.sum(F.when(F.col("prio") < 9, 1).otherwise(0)).over(Window.partitionBy())
    keep = (
        allrows.select("*", has_corridor.alias("_hc"), real.alias("_real"))
        .filter(((F.col("prio") < 4) | ((F.col("prio") == 4) & (F.col("_hc") == 0))) | ((F.col("prio") == 9) & (F.col("_real") == 0)))
    )
    return keep.select(F.row_number().over(w).cast("int").alias("position"), "label", "value", "caption").orderBy("position")


def choropleth_values(polygons: DataFrame, zones: DataFrame, metric: str = "trips") -> DataFrame:
    """Every zone with a polygon and its metric value for the window (null for no data)."""
    _check_metric(metric)
    vals = zones.select(F.col("location_id").alias("_id"), F.col(metric).cast("double").alias("value"))
    return (
        polygons.join(F.broadcast(vals), polygons["location_id"] == vals["_id"], "left")
        .select("location_id", "zone", "borough", "value")
        .orderBy("location_id")
    )


def metric_maximum(zones: DataFrame, metric: str) -> DataFrame:
    """One row: the greatest non-null metric over all by-zone rows, 1 when there is none."""
    return zones.agg(F.coalesce(F.max(F.col(metric).cast("double")), F.lit(1.0)).alias("maximum"))


def choropleth_scale(polygons: DataFrame, zones: DataFrame, metric: str = "trips") -> DataFrame:
    """Each polygon's value relative to the window maximum, as a fill lightness."""
    values = choropleth_values(polygons, zones, metric)
    maximum = metric_maximum(zones, metric).scalar()
    no_data = F.col("value").isNull() | (F.col("maximum") == 0)
    ratio = F.least(F.col("value") / F.col("maximum"), F.lit(1.0))
    return (
        values.withColumn("maximum", maximum)
        .select(
            "location_id",
            "value",
            "maximum",
            F.when(~no_data, ratio).alias("ratio"),
            F.when(~no_data, F.lit(25.0) + F.lit(45.0) * ratio).alias("lightness"),
            no_data.alias("no_data"),
        )
        .orderBy("location_id")
    )


def exact_fixed(x: Column, digits: int) -> Column:
    """x with `digits` decimals, rounded from its exact binary value with halves up (as browsers do).

    The double is scaled by a power of two to an exact integer N (x = N / 2^k);
    rounding then happens in exact decimal integer arithmetic.
    """
    ax = F.abs(x)
    e = F.floor(F.log2(ax))
    k = (F.lit(52) - e).cast("int")
    n = (ax * F.pow(F.lit(2.0), k)).cast(T.DecimalType(38, 0))
    two_k = F.pow(F.lit(2.0), k).cast(T.DecimalType(38, 0))
    half = F.pow(F.lit(2.0), k - 1).cast(T.DecimalType(38, 0))
    num = n * F.lit(10 ** digits).cast(T.DecimalType(38, 0)) + half
    # Exact integer division: subtract the remainder first, so the quotient needs no rounding.
    q = ((num - F.pmod(num, two_k)) / two_k).cast("long")
    small = ax < F.lit(1e-9)
    q = F.when(small, F.lit(0).cast("long")).otherwise(q)
    whole = F.floor(q / F.lit(10 ** digits)).cast("long").cast("string")
    if digits > 0:
        frac = F.lpad(F.pmod(q, F.lit(10 ** digits)).cast("string"), digits, "0")
        text = F.concat(whole, F.lit("."), frac)
    else:
        text = whole
    negative = (x < 0) & (q > 0)
    return F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)


def format_metric(metric: str, value: Column) -> Column:
    """Display text of a metric value: trips 1,234; fare $12.30; tip 15.2%; null or NaN a dash."""
    v = value.cast("double")
    if metric == "trips":
        text = F.format_number(js_round(v), 0)
    elif metric == "average_fare":
        text = F.concat(F.lit("$"), exact_fixed(v, 2))
    elif metric == "average_tip_percent":
        text = F.concat(exact_fixed(v, 1), F.lit("%"))
    else:
        text = exact_fixed(v, 2)
    return F.when(v.isNull() | F.isnan(v), F.lit("—")).otherwise(text)


def metric_format(zones: DataFrame) -> DataFrame:
    """One row per zone and metric: location_id, metric, display text."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), format_metric(m, F.col(m)).alias("text")) for m in ZONE_METRICS])
    return zones.select("location_id", F.explode(entries).alias("e")).select("location_id", "e.metric", "e.text").orderBy("location_id", "metric")


def legend_bins(zones: DataFrame, metric: str = "trips") -> DataFrame:
    """Five equal bins from the window maximum down to zero, then a no-data row."""
    _check_metric(metric)
    steps = F.array(*[F.lit(i) for i in (4, 3, 2, 1, 0, None)])
    bins = metric_maximum(zones, metric).select("maximum", F.posexplode(steps).alias("p", "i"))
    lower = F.col("maximum") * F.col("i") / F.lit(5.0)
    upper = F.col("maximum") * (F.col("i") + 1) / F.lit(5.0)
    label = F.concat(format_metric(metric, lower), F.lit(" – "), format_metric(metric, upper))
    return bins.select(
        (F.col("p") + 1).cast("int").alias("position"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.when(F.col("i").isNull(), "No data").otherwise(label).alias("label"),
    ).orderBy("position")


def flow_style(flows: DataFrame) -> DataFrame:
    """Line weight and opacity of each top flow relative to the busiest one."""
    everything = Window.partitionBy()
    max_trips = F.max("trips").over(everything)
    log_max = F.when(F.log(max_trips + 1) != 0, F.log(max_trips + 1)).otherwise(F.lit(1.0))
    return flows.select(
        "pu_location_id",
        "do_location_id",
        "trips",
        (F.lit(1.5) + F.lit(4.5) * F.log(F.col("trips") + 1) / log_max).alias("weight"),
        (F.lit(0.3) + F.lit(0.55) * F.col("trips") / max_trips).alias("opacity"),
    ).orderBy(F.desc("trips"), "pu_location_id", "do_location_id")


def flow_arcs(flows: DataFrame, samples: int = 40) -> DataFrame:
    """41 points of a quadratic curve per flow, bending to the left of the start-to-end line."""
    s_lat, s_lng = F.col("pickup_latitude"), F.col("pickup_longitude")
    e_lat, e_lng = F.col("dropoff_latitude"), F.col("dropoff_longitude")
    d_lat, d_lng = e_lat - s_lat, e_lng - s_lng
    raw = F.sqrt(d_lat * d_lat + d_lng * d_lng)
    dist = F.when(raw == 0, F.lit(1e-9)).otherwise(raw)
    offset = dist * F.lit(0.18)
    c_lat = (s_lat + e_lat) / 2 + (-d_lng / dist) * offset
    c_lng = (s_lng + e_lng) / 2 + (d_lat / dist) * offset
    pts = flows.select(
        "pu_location_id", "do_location_id", s_lat.alias("sa"), s_lng.alias("sn"), e_lat.alias("ea"), e_lng.alias("en"),
        c_lat.alias("ca"), c_lng.alias("cn"), F.explode(F.sequence(F.lit(0), F.lit(samples))).alias("step"),
    )
    r = F.col("step") / F.lit(float(samples))
    inv = F.lit(1.0) - r
    return pts.select(
        "pu_location_id",
        "do_location_id",
        F.col("step").cast("int"),
        (inv * inv * F.col("sa") + F.lit(2.0) * inv * r * F.col("ca") + r * r * F.col("ea")).alias("latitude"),
        (inv * inv * F.col("sn") + F.lit(2.0) * inv * r * F.col("cn") + r * r * F.col("en")).alias("longitude"),
    ).orderBy("pu_location_id", "do_location_id", "step")


def window_presets(data_range: DataFrame) -> DataFrame:
    """Full range, first day, first week (when there are trips), then reset; times cut to the minute."""
    start = F.col("start").cast("timestamp_ntz")
    end = F.col("end").cast("timestamp_ntz")

    def preset(label, a, b):
        return F.struct(F.lit(label).alias("label"), a.alias("start"), b.alias("end"))

    none = F.lit(None).cast("string")
    full = F.array(
        preset("Full range", minute_text(start), minute_text(end)),
        preset("First day", minute_text(start), minute_text(start + F.expr("INTERVAL 1 DAY"))),
        preset("First week", minute_text(start), minute_text(start + F.expr("INTERVAL 7 DAYS"))),
        preset("Reset", none, none),
    )
    only_reset = F.array(preset("Reset", none, none))
    arr = F.when(F.col("start").isNotNull() & F.col("end").isNotNull(), full).otherwise(only_reset)
    return data_range.select(F.posexplode(arr).alias("p", "s")).select(
        (F.col("p") + 1).cast("int").alias("position"), "s.label", "s.start", "s.end"
    ).orderBy("position")


def csv_lines(result: DataFrame, order: list[Column]) -> DataFrame:
    """A small result as CSV text lines: line 1 the header, then one line per row in `order`.

    Numbers are written as their shortest decimal text, booleans as true/false,
    nulls as empty fields; fields with a quote, comma or newline are quoted.
    """
    header = ",".join(result.columns)
    fields = [csv_field(shortest_text(F.col(f.name), f.dataType)) for f in result.schema.fields]
    body = result.select(F.row_number().over(Window.orderBy(*order)).alias("_n"), F.concat_ws(",", *fields).alias("line"))
    head = result.sparkSession.createDataFrame([(0, header)], "_n int, line string")
    lines = head.unionByName(body.select(F.col("_n").cast("int"), "line"))
    non_empty = F.max("_n").over(Window.partitionBy()) > 0
    return lines.select("*", non_empty.alias("_any")).filter("_any").select((F.col("_n") + 1).cast("int").alias("line_no"), "line").orderBy("line_no")


def write_lines(lines: DataFrame, folder: str, name: str) -> str | None:
    """Write CSV lines as the file `folder/name`: lines joined by single newlines, none after
    the last. Nothing is written for an empty result. Returns the file path.

    An export is a download of an already-reduced result (at most one row per hour,
    zone or top flow), so its text is joined by Spark into one value and written
    as a single file through the cluster file system.
    """
    doc = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"])).alias("text"),
    ).first()
    if doc is None or doc["n"] == 0:
        return None
    spark = lines.sparkSession
    jvm = spark._jvm
    target = f"{folder.rstrip('/')}/{name}"
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(doc["text"].encode("utf-8")))
    finally:
        out.close()
    return target


def json_rows(result: DataFrame, key: str) -> DataFrame:
    """Each row as a JSON object (keys in column order, nulls written as null)."""
    return result.select(key, F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("json"))
