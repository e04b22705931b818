"""Reference SQL (DuckDB dialect) for some reports, kept beside their Spark code.

Each report's SQL reads the kept_trips and zone_listing CTEs, which restate
the cleaning rules and the zone merge independently of the Spark code; tests
run the SQL in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Reports with a reference statement of their own, and the CTEs every one of them uses.
REPORTS_WITH_SQL = (
    "hourly_demand",
    "by_zone",
    "trip_summary",
    "daily_demand",
    "hourly_demand_by_borough",
    "fare_components_by_month",
    "zone_listing",
    "monthly_summary",
    "speed_by_hour",
    "inter_borough_share_by_hour",
    "weekday_weekend_hourly",
    "zone_hour_demand",
    "borough_flows",
    "payment_type_mix",
    "rate_code_fares",
    "data_range",
    "late_pickups",
    "vendor_share_by_month",
    "trips_under_way",
    "cabs_to_place",
    "overcharged_trips",
)
# Reports whose statement file has another name than the report.
_FILES = {"zone_listing": "zone_listing_report"}
_CTES = ("zone_listing", "kept_trips", "trip_spans")


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def sql_for(report: str) -> str:
    """Complete DuckDB statement of a report over views named after the raw tables."""
    ctes = ",\n".join(_text(c).strip() for c in _CTES)
    return f"WITH {ctes}\n{_text(_FILES.get(report, report))}"


def text_ingest_sql() -> str:
    """DuckDB statement of the rows kept by the ingest of the CSV-text months (stored columns)."""
    parse = (_HERE.parent / "sources" / "trip_text_parse.sql").read_text().strip()
    kept = _text("kept_trips").strip().replace("FROM trip_records", "FROM parsed_text")
    return f"WITH {_text('zone_listing').strip()},\n{parse},\n{kept}\nSELECT * FROM kept_trips"


def kept_trips_sql() -> str:
    """DuckDB statement of the rows kept by the ingest of trip_records (stored columns)."""
    return f"WITH {_text('zone_listing').strip()},\n{_text('kept_trips').strip()}\nSELECT * FROM kept_trips"
