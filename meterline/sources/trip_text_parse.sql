-- CSV-text trips parsed to raw types: numbers and timestamps trimmed, missing-value tokens and
-- unparseable values null, integer codes accepting '2.0'; text fields kept as given.
parsed_text AS (
  SELECT
    CASE WHEN trim(VendorID) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan')
          AND TRY_CAST(trim(VendorID) AS DOUBLE) = floor(TRY_CAST(trim(VendorID) AS DOUBLE))
         THEN CAST(TRY_CAST(trim(VendorID) AS DOUBLE) AS INTEGER) END AS VendorID,
    CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
    CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN TRY_CAST(replace(trim(tpep_dropoff_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime,
    CASE WHEN trim(passenger_count) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(passenger_count) AS DOUBLE) END AS passenger_count,
    CASE WHEN trim(trip_distance) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
    CASE WHEN trim(RatecodeID) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(RatecodeID) AS DOUBLE) END AS RatecodeID,
    CASE WHEN trim(store_and_fwd_flag) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN store_and_fwd_flag END AS store_and_fwd_flag,
    CASE WHEN trim(PULocationID) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan')
          AND TRY_CAST(trim(PULocationID) AS DOUBLE) = floor(TRY_CAST(trim(PULocationID) AS DOUBLE))
         THEN CAST(TRY_CAST(trim(PULocationID) AS DOUBLE) AS INTEGER) END AS PULocationID,
    CASE WHEN trim(DOLocationID) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan')
          AND TRY_CAST(trim(DOLocationID) AS DOUBLE) = floor(TRY_CAST(trim(DOLocationID) AS DOUBLE))
         THEN CAST(TRY_CAST(trim(DOLocationID) AS DOUBLE) AS INTEGER) END AS DOLocationID,
    CASE WHEN trim(payment_type) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan')
          AND TRY_CAST(trim(payment_type) AS DOUBLE) = floor(TRY_CAST(trim(payment_type) AS DOUBLE))
         THEN CAST(TRY_CAST(trim(payment_type) AS DOUBLE) AS BIGINT) END AS payment_type,
    CASE WHEN trim(fare_amount) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount,
    CASE WHEN trim(extra) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(extra) AS DOUBLE) END AS extra,
    CASE WHEN trim(mta_tax) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS mta_tax,
    CASE WHEN trim(tip_amount) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount,
    CASE WHEN trim(tolls_amount) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END AS tolls_amount,
    CASE WHEN trim(improvement_surcharge) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN trim(total_amount) NOT IN ('', 'N/A', 'NA', 'NULL', 'nan') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
    CAST(NULL AS DOUBLE) AS congestion_surcharge,
    CAST(NULL AS DOUBLE) AS Airport_fee,
    source_file
  FROM trip_text_records
)
