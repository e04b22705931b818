-- The zone dimension after the zones job and the lookup job: location_id, zone, service_zone, borough.
shape_zones AS (
  SELECT LocationID AS location_id,
         arg_min(zone, record_no) AS zone,
         arg_min(borough, record_no) AS borough
  FROM zone_shapes
  WHERE LocationID IS NOT NULL
  GROUP BY LocationID
),
lookup_lines AS (
  SELECT DISTINCT
    TRY_CAST(trim(LocationID) AS INTEGER) AS location_id,
    CASE WHEN Borough IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE Borough END AS borough,
    CASE WHEN Zone IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE Zone END AS zone,
    CASE WHEN service_zone IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE service_zone END AS service_zone,
    line_no
  FROM zone_lookup
),
lookup_ids AS (
  SELECT location_id,
         arg_min_null(zone, line_no) AS zone,
         arg_min_null(borough, line_no) AS borough,
         arg_max_null(service_zone, line_no) AS service_zone
  FROM lookup_lines
  WHERE location_id IS NOT NULL
  GROUP BY location_id
),
zone_listing AS (
  SELECT COALESCE(s.location_id, l.location_id) AS location_id,
         CASE WHEN s.location_id IS NOT NULL THEN s.zone ELSE l.zone END AS zone,
         l.service_zone AS service_zone,
         CASE WHEN s.location_id IS NOT NULL THEN s.borough ELSE l.borough END AS borough
  FROM shape_zones s
  FULL OUTER JOIN lookup_ids l ON s.location_id = l.location_id
)
