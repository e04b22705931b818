-- Per pickup hour: trips, trips crossing borough lines and their share.
SELECT pickup_hour, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE is_inter_borough) AS inter_borough_trips,
       CAST(COUNT(*) FILTER (WHERE is_inter_borough) AS DOUBLE) / COUNT(*) AS share
FROM kept_trips GROUP BY 1 ORDER BY 1
