-- Rows of trip_records kept by the ingest rules, with the stored columns of the trip fact.
-- Needs the zone_listing CTE (location_id -> borough) for is_inter_borough.
raw_folded AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
         CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
         CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS Airport_fee,
         source_file,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us
  FROM trip_records
),
survivors AS (
  SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee, source_file, us
  FROM raw_folded
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND us >= 30000000 AND us <= 21600000000
    AND NOT COALESCE(trip_distance <= 0 OR trip_distance > 100, false)
    AND NOT COALESCE(trip_distance / (floor(us / 1000000) / 3600.0) > 80, false)
    AND NOT COALESCE(fare_amount < 0 OR fare_amount > 1000, false)
),
derived AS (
  SELECT s.*,
         CAST(floor(us / 1000000) AS BIGINT) AS dur,
         CASE WHEN payment_type = 1 AND fare_amount <> 0 THEN tip_amount / fare_amount * 100 END AS tip_raw,
         pu.borough AS pu_borough, dz.borough AS do_borough
  FROM survivors s
  LEFT JOIN zone_listing pu ON pu.location_id = s.PULocationID
  LEFT JOIN zone_listing dz ON dz.location_id = s.DOLocationID
),
kept_trips AS (
  SELECT
    CASE WHEN VendorID IN (1, 2) THEN VendorID END AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(passenger_count AS SMALLINT) AS passenger_count,
    CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(8,2)) AS trip_distance,
    CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6, 99) THEN CAST(RatecodeID AS INTEGER) END AS rate_code_id,
    CASE WHEN store_and_fwd_flag = 'Y' THEN true WHEN store_and_fwd_flag = 'N' THEN false END AS store_and_fwd_flag,
    PULocationID AS pu_location_id,
    DOLocationID AS do_location_id,
    CASE WHEN payment_type IN (1, 2, 3, 4, 5, 6) THEN CAST(payment_type AS INTEGER) END AS payment_type_id,
    CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
    CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) AS extra,
    CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
    CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
    CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
    CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge,
    CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
    CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
    dur AS trip_duration_sec,
    CAST(CAST(trip_distance / (dur / 3600.0) AS VARCHAR) AS DECIMAL(6,2)) AS avg_speed_mph,
    CAST(CAST(fare_amount / trip_distance AS VARCHAR) AS DECIMAL(10,2)) AS fare_per_mile,
    CAST(CAST(CASE WHEN tip_raw >= 0 AND tip_raw <= 100 THEN tip_raw END AS VARCHAR) AS DECIMAL(6,2)) AS tip_pct,
    CAST(hour(tpep_pickup_datetime) AS SMALLINT) AS pickup_hour,
    CAST(isodow(tpep_pickup_datetime) - 1 AS SMALLINT) AS pickup_dow,
    isodow(tpep_pickup_datetime) >= 6 AS is_weekend,
    COALESCE(pu_borough IS NOT NULL AND do_borough IS NOT NULL AND pu_borough <> do_borough, false) AS is_inter_borough
  FROM derived
)
