-- Per raw source file: rows, null pickups, pickups before or after the file's month, earliest and latest pickup.
SELECT source_file, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS TIMESTAMP)) AS before_month,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime >= CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AS after_month,
       min(tpep_pickup_datetime) AS earliest, max(tpep_pickup_datetime) AS latest
FROM trip_records GROUP BY 1 ORDER BY 1
