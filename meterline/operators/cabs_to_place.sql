-- Per date and zone: pickups, dropoffs, and the greatest shortage of cabs that builds up during the day.
SELECT service_date, location_id, SUM(pickups)::BIGINT AS pickups, SUM(dropoffs)::BIGINT AS dropoffs, greatest(MAX(missing), 0)::BIGINT AS cabs_needed
FROM (
  SELECT *, SUM(pickups - dropoffs) OVER (PARTITION BY service_date, location_id ORDER BY moment) AS missing
  FROM (
    SELECT CAST(moment AS DATE) AS service_date, location_id, moment, SUM(p) AS pickups, SUM(d) AS dropoffs
    FROM (
      SELECT pickup_datetime AS moment, pu_location_id AS location_id, 1 AS p, 0 AS d FROM kept_trips
      UNION ALL
      SELECT dropoff_datetime, do_location_id, 0, 1 FROM kept_trips
    )
    WHERE location_id IS NOT NULL
    GROUP BY ALL
  )
)
GROUP BY 1, 2 ORDER BY 1, 2
