"""Reports over a source folder: each takes (spark, folder, parameters) and returns a DataFrame.

The folder's raw tables are loaded into stored tables once per session
(zone dimension and trip fact, see warehouse.store_for); every report then
answers its question from those tables. Parameters have the defaults a
dashboard starts with: no time window, metric `trips`, top 50 flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.constants import TRIP_EXTRACT_COLUMNS, TRIP_FACT_COLUMNS
from meterline.operators import analytics, approximate, audit, dimensions, durations, fares, fleet, geometry, insights, validation
from meterline.plans import ingest, inputs, load
from meterline.plans.warehouse import store_for
from meterline.session import run_folder
from meterline.sources import trips as trip_sources
from meterline.sources.trips import parse_trip_text, read_trip_source


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_summary(store_for(spark, folder).trips())


def hourly_demand(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.hourly_demand(store_for(spark, folder).trips(), start, end)


def by_zone(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.by_zone(s.trips(), s.listing(), start, end)


def by_zone_top(spark: SparkSession, folder: str, start=None, end=None, top: int | None = 10) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.by_zone_top(s.trips(), s.listing(), start, end, top)


def flows(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.flows(s.trips(), geometry.zone_centroids(s.zones.zones), top)


def data_range(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.data_range(store_for(spark, folder).trips())


def list_trips(spark: SparkSession, folder: str, start=None, end=None, min_distance=None, max_distance=None, limit: int = 100, offset: int = 0, after=None) -> DataFrame:
    return analytics.list_trips(store_for(spark, folder).trips(), start, end, min_distance, max_distance, limit, offset, after)


def list_trips_filtered(
    spark: SparkSession,
    folder: str,
    start=None,
    end=None,
    min_distance=None,
    max_distance=None,
    borough: str | None = None,
    payment_type_id: int | None = None,
    limit: int = 100,
    offset: int = 0,
    after=None,
) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.list_trips_filtered(s.trips(), s.listing(), start, end, min_distance, max_distance, borough, payment_type_id, limit, offset, after)


def daily_demand(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.daily_demand(store_for(spark, folder).trips(), start, end)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_summary(store_for(spark, folder).trips())


def zone_hour_demand(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.zone_hour_demand(s.trips(), s.listing(), start, end)


def borough_flows(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.borough_flows(s.trips(), s.listing(), start, end)


def inter_borough_share_by_hour(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.inter_borough_share_by_hour(store_for(spark, folder).trips(), start, end)


def payment_type_mix(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.payment_type_mix(store_for(spark, folder).trips(), start, end)


def rate_code_fares(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.rate_code_fares(store_for(spark, folder).trips(), start, end)


def weekday_weekend_hourly(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.weekday_weekend_hourly(store_for(spark, folder).trips(), start, end)


def speed_by_hour(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return analytics.speed_by_hour(store_for(spark, folder).trips(), start, end)


def zone_listing(spark: SparkSession, folder: str) -> DataFrame:
    return store_for(spark, folder).listing().orderBy("location_id")


def zones_with_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.zones_with_geometry(store_for(spark, folder).zones.listing_with_geometry())


def zone_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.zone_centroids(store_for(spark, folder).zone_job.zones).orderBy("location_id")


def zone_geojson_features(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.zone_geojson_features(store_for(spark, folder).zones.listing_with_geometry())


def zones_geojson(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.zones_feature_collection(store_for(spark, folder).zones.listing_with_geometry())


def borough_outlines(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.borough_outlines(store_for(spark, folder).zone_job.listing_with_geometry())


def load_zones(spark: SparkSession, folder: str) -> DataFrame:
    z = store_for(spark, folder).zone_job
    return geometry.zone_report(z.zones, z.boroughs)


def ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact written by the ingest job (its 26 stored columns)."""
    return store_for(spark, folder).trips().select(*TRIP_FACT_COLUMNS)


def ingest_trip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest of the CSV-text months: parse, then clean and store exactly as the parquet ingest."""
    s = store_for(spark, folder)
    text = inputs.trip_text_records(spark, folder)
    run = ingest.run_trip_ingest(spark, parse_trip_text(text), s.listing(), run_folder(spark, "meterline-text-ingest"))
    return ingest.read_fact(spark, run.fact_path).select(*TRIP_FACT_COLUMNS)


def seed_code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The code tables of a new store, with how often the trips use each code."""
    tables = load.seed_code_tables(spark, run_folder(spark, "meterline-codes"))
    return dimensions.code_usage(tables, inputs.trip_records(spark, folder))


def ingest_trip_files(spark: SparkSession, files: str, borough_map: DataFrame) -> DataFrame:
    """Ingest of a folder of monthly trip files (parquet, or CSV where there is none): the stored trips, each with its file."""
    run = ingest.run_trip_ingest(spark, read_trip_source(spark, files), borough_map, run_folder(spark, "meterline-file-ingest"))
    return ingest.read_fact(spark, run.fact_path).select("source_file", *TRIP_FACT_COLUMNS)


def trip_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table the ingest run wrote (dropped rows, then nulled fields, by count)."""
    return ingest.read_audit(spark, store_for(spark, folder).run.audit_path)


def trip_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row summary the ingest run stored."""
    return ingest.read_summary(spark, store_for(spark, folder).run.summary_path)


def audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """What the ingest run stored of each file: rows in and out, drops and nulled fields."""
    return ingest.read_audit_by_file(spark, store_for(spark, folder).run).orderBy("source_file", "category", "reason")


def source_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.source_file_counts(inputs.trip_records(spark, folder), store_for(spark, folder).trips())


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of every dropped raw row with its reason, as the ingest run wrote it."""
    return ingest.read_rejected(spark, store_for(spark, folder).run)


def zone_orphan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Kept trips whose zone ids are not in the zone dimension, written to a quarantine table."""
    s = store_for(spark, folder)
    return audit.quarantine_orphans(s.trips().select(*TRIP_FACT_COLUMNS), s.listing(), run_folder(spark, "meterline-orphans"))[0]


def zone_orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many kept trips fail the zone check on each side (pickup, dropoff or both)."""
    s = store_for(spark, folder)
    return audit.quarantine_orphans(s.trips().select(*TRIP_FACT_COLUMNS), s.listing(), run_folder(spark, "meterline-orphans"))[1]


def late_pickups(spark: SparkSession, folder: str) -> DataFrame:
    return validation.late_pickups(inputs.trip_records(spark, folder))


def raw_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    parquet = trip_sources.schema_report(inputs.trip_records(spark, folder), "trip_records", spark)
    text = trip_sources.schema_report(inputs.trip_text_records(spark, folder), "trip_text_records", spark)
    return parquet.unionByName(text)


def text_timestamp_quality(spark: SparkSession, folder: str) -> DataFrame:
    return trip_sources.timestamp_text_quality(inputs.trip_text_records(spark, folder)).orderBy("source_file", "column_name")


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.zone_lookup_conflicts(inputs.zone_lookup(spark, folder))


def zone_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.zone_attribute_conflicts(inputs.zone_shapes(spark, folder))


def borough_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    raw_lookup = spark.read.parquet(inputs.table_path(folder, "zone_lookup"))
    return validation.borough_name_variants(inputs.zone_shapes(spark, folder), raw_lookup)


def reproject_zone_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.reproject_vertices(inputs.zone_shapes(spark, folder))


def load_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension after the zones job and the lookup job."""
    z = store_for(spark, folder).zones
    return (
        z.zones.join(F.broadcast(z.boroughs), "borough_id", "left")
        .select(
            "location_id",
            "zone",
            "service_zone",
            F.col("name").alias("borough"),
            "borough_id",
            F.col("geometry").isNotNull().alias("has_geometry"),
        )
        .orderBy("location_id")
    )


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run zones, lookup and trips into a new store and report the rows of each stored table."""
    return load.run_full_load(spark, folder, run_folder(spark, "meterline-full-load"))


def _window_tables(spark: SparkSession, folder: str, start=None, end=None):
    s = store_for(spark, folder)
    trips = s.trips()
    return s, analytics.hourly_demand(trips, start, end), analytics.by_zone(trips, s.listing(), start, end)


def _flows50(spark: SparkSession, folder: str) -> DataFrame:
    return flows(spark, folder, 50)


def top_zones_by_metric(spark: SparkSession, folder: str, start=None, end=None, metric: str = "trips") -> DataFrame:
    _, _, zones = _window_tables(spark, folder, start, end)
    return insights.top_zones_by_metric(zones, metric)


def insight_peak_hour(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return insights.peak_hour(hourly_demand(spark, folder, start, end))


def insight_top_zone(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return insights.top_zone(by_zone(spark, folder, start, end))


def insight_corridor(spark: SparkSession, folder: str) -> DataFrame:
    return insights.corridor(_flows50(spark, folder))


def insight_concentration(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return insights.concentration(by_zone(spark, folder, start, end))


def insight_cards(spark: SparkSession, folder: str, start=None, end=None, show_flows: bool = True) -> DataFrame:
    """Cards from one pass over the trips (hourly and by-zone figures together, stored as they serve several cards)
    plus the top flows."""
    s = store_for(spark, folder)
    both = analytics.dashboard_window(s.trips(), s.listing(), start, end).checkpoint()
    hourly = both.filter(F.col("kind") == "hour").select(
        F.col("hour_or_zone").cast("short").alias("pickup_hour"), "trips", "average_fare", "average_tip_percent"
    )
    zones = both.filter(F.col("kind") == "zone").select(
        F.col("hour_or_zone").alias("location_id"), "zone", "borough", "trips", "average_fare", "average_tip_percent"
    )
    return insights.insight_cards(hourly, zones, _flows50(spark, folder), show_flows)


def choropleth_values(spark: SparkSession, folder: str, start=None, end=None, metric: str = "trips") -> DataFrame:
    s, _, zones = _window_tables(spark, folder, start, end)
    polygons = geometry.zones_with_geometry(s.zones.listing_with_geometry())
    return insights.choropleth_values(polygons, zones, metric)


def choropleth_scale(spark: SparkSession, folder: str, start=None, end=None, metric: str = "trips") -> DataFrame:
    s, _, zones = _window_tables(spark, folder, start, end)
    polygons = geometry.zones_with_geometry(s.zones.listing_with_geometry())
    return insights.choropleth_scale(polygons, zones, metric)


def legend_bins(spark: SparkSession, folder: str, start=None, end=None, metric: str = "trips") -> DataFrame:
    _, _, zones = _window_tables(spark, folder, start, end)
    return insights.legend_bins(zones, metric)


def metric_format(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    _, _, zones = _window_tables(spark, folder, start, end)
    return insights.metric_format(zones)


def flow_style(spark: SparkSession, folder: str) -> DataFrame:
    return insights.flow_style(_flows50(spark, folder))


def flow_arcs(spark: SparkSession, folder: str) -> DataFrame:
    return insights.flow_arcs(_flows50(spark, folder))


def window_presets(spark: SparkSession, folder: str) -> DataFrame:
    return insights.window_presets(data_range(spark, folder))


def dashboard_window(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Hourly and by-zone figures of one window from a single pass over the windowed trips."""
    s = store_for(spark, folder)
    return analytics.dashboard_window(s.trips(), s.listing(), start, end)


def hourly_json(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return insights.json_rows(hourly_demand(spark, folder, start, end), "pickup_hour").orderBy("pickup_hour")


def _export(spark: SparkSession, result: DataFrame, order, name: str) -> DataFrame:
    """The lines of a small result, stored once for both the file and the caller."""
    lines = insights.csv_lines(result, order).checkpoint()
    insights.write_lines(lines, run_folder(spark, "meterline-export"), name)
    return lines


def export_hourly_csv(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    result = hourly_demand(spark, folder, start, end)
    return _export(spark, result, [F.asc("pickup_hour")], "hourly_demand.csv")


def export_zones_csv(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    result = by_zone(spark, folder, start, end)
    return _export(spark, result, [F.desc("trips"), F.asc("location_id")], "zones.csv")


def export_top_zones_csv(spark: SparkSession, folder: str, start=None, end=None, metric: str = "trips") -> DataFrame:
    zones = by_zone(spark, folder, start, end).checkpoint()
    top = insights.top_zones_by_metric(zones, metric).select("rank", F.col("location_id").alias("_id"))
    result = top.join(zones, top["_id"] == zones["location_id"]).select("rank", *zones.columns)
    ordered = insights.csv_lines(result, [F.asc("rank")])
    header_fix = ordered.select(
        "line_no",
        F.when(F.col("line_no") == 1, F.lit(",".join(zones.columns))).otherwise(F.regexp_replace("line", r"^[^,]*,", "")).alias("line"),
    )
    insights.write_lines(header_fix, run_folder(spark, "meterline-export"), "top_zones.csv")
    return header_fix


def export_flows_csv(spark: SparkSession, folder: str) -> DataFrame:
    result = _flows50(spark, folder)
    return _export(spark, result, [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")], "flows.csv")


def fare_quantiles_by_hour(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return approximate.fare_quantiles_by_hour(store_for(spark, folder).trips(), start, end)


def approx_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    s = store_for(spark, folder)
    return approximate.approx_distinct_destinations(s.trips(), s.listing())


def approx_top_flows(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    return approximate.approx_top_flows(store_for(spark, folder).trips(), top)


def sampled_hourly_demand(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return approximate.sampled_hourly_demand(store_for(spark, folder).trips(), fraction, seed)


def ingest_chunk_dedup_parity(spark: SparkSession, folder: str, chunk_rows: int = 50_000) -> DataFrame:
    """Audit of the trip ingest with duplicates removed only within row chunks of each file."""
    s = store_for(spark, folder)
    return approximate.chunked_audit(inputs.trip_records_with_row_ids(spark, folder), chunk_rows, s.listing())


def zone_overlap_flags(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.zone_overlap_flags(inputs.zone_shapes(spark, folder))


def hourly_demand_by_borough(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    s = store_for(spark, folder)
    return analytics.hourly_demand_by_borough(s.trips(), s.listing(), start, end)


def vendor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_share_by_month(store_for(spark, folder).trips())


def fare_components_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_components_by_month(store_for(spark, folder).trips())


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at once in each clock hour, at the peak and on average."""
    return fleet.trips_under_way(store_for(spark, folder).trips())


def trip_duration_estimates(spark: SparkSession, folder: str, cut: str = "2026-06-01") -> DataFrame:
    """Estimated beside actual duration of each trip of the month from `cut` on, learned from all trips before."""
    trips, start = store_for(spark, folder).trips(), F.lit(cut).cast("timestamp_ntz")
    # Only rows before the cut are learned from; the month after it is estimated.
    model = durations.fitted(trips.filter(F.col("pickup_datetime") < start))
    month = trips.filter((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < start + F.expr("INTERVAL 1 MONTH")))
    columns = ["pickup_datetime", "pu_location_id", "do_location_id", "trip_distance", "trip_duration_sec"]
    return durations.estimated(month, model).select(*columns, "estimated_sec")


def trip_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trip with names in place of codes, written as a flat table by pickup month."""
    s, target = store_for(spark, folder), run_folder(spark, "meterline-extract")
    codes = load.seed_code_tables(spark, run_folder(spark, "meterline-codes"))
    named = dimensions.with_names(s.trips(), s.listing(), codes).select(*TRIP_EXTRACT_COLUMNS, "pickup_month")
    named.write.partitionBy("pickup_month").parquet(target)
    return spark.read.schema(named.schema).parquet(target).select(*TRIP_EXTRACT_COLUMNS)


def zone_union_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parts, holes, border and area of each zone's united shape; the shapes are written as a table."""
    unions, target = geometry.zone_unions(inputs.zone_shapes(spark, folder)), run_folder(spark, "meterline-unions")
    unions.write.parquet(target)
    return geometry.union_report(spark.read.schema(unions.schema).parquet(target))


def zone_overlap_flags_strict(spark: SparkSession, folder: str) -> DataFrame:
    """How far records of one zone overlap, among the loaded shapes and among the drafts."""
    tables = {"zone_shapes": inputs.zone_shapes(spark, folder), "zone_shape_drafts": inputs.zone_shape_drafts(spark, folder)}
    loaded, drafts = (geometry.zone_overlaps(records).select(F.lit(name).alias("source"), "*") for name, records in tables.items())
    return loaded.unionByName(drafts)


def zone_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Where pickups cluster in each hour of the day."""
    return geometry.zone_hotspots(store_for(spark, folder).trips(), inputs.zone_shapes(spark, folder))


def cabs_to_place(spark: SparkSession, folder: str) -> DataFrame:
    """Cabs that must stand in each zone when a day begins."""
    return fleet.cabs_to_place(store_for(spark, folder).trips())


def demand_forecast(spark: SparkSession, folder: str, cut: str = "2026-06-01") -> DataFrame:
    """Expected beside actual trips of each zone and hour of the month from `cut` on."""
    s = store_for(spark, folder)
    return fleet.demand_forecast(s.trips(), s.listing(), cut)


def overcharged_trips(spark: SparkSession, folder: str, times: int = 5) -> DataFrame:
    """Trips that cost far more than their route usually does."""
    return fares.overcharged_trips(store_for(spark, folder).trips(), times)


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the raw values of each file month moved from the month before."""
    return validation.delivery_drift(inputs.trip_records(spark, folder))
