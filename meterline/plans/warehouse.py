"""The stored tables a source folder leads to, built once per session.

Reports ask the same questions of the same stored data: the zone dimension
(zones job, then lookup job) and the trip fact (ingest job). The first report
over a folder runs those jobs and stores their output in the shared
checkpoint folder; later reports in the session read the stored tables, as a
dashboard reads a warehouse. Stored data cuts the lineage, so a lost
executor costs a re-read, not a re-run of the whole chain.

Trip reports need only the zones' attributes (names, boroughs), so those are
stored first, without any geometry work; the zone geometries (reprojection,
dissolve, area and centroid) are stored the first time a map or geometry
report asks for them. The trips are loaded when a report first asks for them or
for the load's audit.
"""

from __future__ import annotations

import os
import threading
import time

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.geometry import zone_measures
from meterline.plans import ingest, inputs, load
from meterline.session import bounded_broadcast, prepare_session, run_folder

_LOCK = threading.RLock()
_STORES: dict[tuple[str, str, tuple], "Store"] = {}

_ATTRIBUTES = ("location_id", "zone", "service_zone", "borough_id")


class Store:
    """Stored tables of one source folder: zone attributes, trip fact, and (on demand) zone geometry."""

    def __init__(self, spark: SparkSession, folder: str, target: str, attributes: inputs.ZoneTables, timings: dict):
        self.spark = spark
        self.folder = folder
        self.target = target
        self.attributes = attributes
        self.timings = timings
        self._run: ingest.IngestResult | None = None
        self._fact: DataFrame | None = None
        self._zone_job: inputs.ZoneTables | None = None
        self._zones: inputs.ZoneTables | None = None

    def listing(self) -> DataFrame:
        """location_id, zone, service_zone, borough (name) of the zone dimension."""
        return self.attributes.listing()

    @property
    def run(self) -> ingest.IngestResult:
        """The load of the folder's trips, with its audit."""
        with _LOCK:
            if self._run is None:
                t0 = time.time()
                raw = inputs.trip_records(self.spark, self.folder)
                self._run = ingest.run_trip_ingest(self.spark, raw, bounded_broadcast(self.listing()), self.target)
                self.timings["ingest_sec"] = time.time() - t0
            return self._run

    @property
    def fact(self) -> DataFrame:
        with _LOCK:
            if self._fact is None:
                self._fact = ingest.read_fact(self.spark, self.run.fact_path)
            return self._fact

    def trips(self) -> DataFrame:
        """The stored fact (26 columns, trip_id, source_file, pickup_month partition)."""
        return self.fact

    @property
    def zone_job(self) -> inputs.ZoneTables:
        """Zone tables after the zones job alone, with geometry and its measures."""
        with _LOCK:
            if self._zone_job is None:
                self._zone_job = _measured(load.store_zones(self.spark, self.folder, self.target))
            return self._zone_job

    @property
    def zones(self) -> inputs.ZoneTables:
        """The zone dimension after the zones and lookup jobs, with geometry and its measures."""
        with _LOCK:
            if self._zones is None:
                self.zone_job  # the lookup merges into the tables that the zones job stores
                self._zones = _measured(load.store_lookup(self.spark, self.folder, self.target))
            return self._zones


def _measured(tables: inputs.ZoneTables) -> inputs.ZoneTables:
    """Stored zone tables with each zone's area and centroid, which are kept for later reports."""
    return inputs.ZoneTables(zone_measures(tables.zones).checkpoint(eager=True), tables.boroughs)


def _state(spark: SparkSession, folder: str) -> tuple:
    """Number, size and last change of the files of a folder's raw tables."""
    found = []
    for name in ("trip_records", "zone_shapes", "zone_lookup"):
        path = spark._jvm.org.apache.hadoop.fs.Path(inputs.table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        content = files.getContentSummary(path)
        found.append((content.getFileCount(), content.getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def _attributes_only(tables: inputs.ZoneTables) -> inputs.ZoneTables:
    """Zone tables without geometry, written to the checkpoint folder. Catalyst drops the
    reprojection and the shape grouping, since no geometry column is asked for."""
    zones = tables.zones.select(*_ATTRIBUTES)
    return inputs.ZoneTables(zones.checkpoint(eager=True), tables.boroughs.checkpoint(eager=True))


def store_for(spark: SparkSession, folder: str) -> Store:
    """The stored tables of `folder` for this session, built on first use and again when its files have changed."""
    prepare_session(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), _state(spark, folder))
    with _LOCK:
        hit = _STORES.get(key)
        if hit is not None:
            return hit
        t0 = time.time()
        attributes = _attributes_only(inputs.zone_tables(spark, folder))
        store = Store(spark, folder, run_folder(spark, "meterline-store"), attributes, {"zones_sec": time.time() - t0})
        _STORES[key] = store
        return store
