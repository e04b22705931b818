-- Per clock hour: the greatest number of trips under way at one moment (always a pickup or the hour's start), and the mean.
SELECT hour_start, peak_trips, mean_trips
FROM (
  SELECT hour_start, MAX(n) AS peak_trips
  FROM (
    SELECT m.hour_start, m.moment, COUNT(*) AS n
    FROM (SELECT DISTINCT hour_start, greatest(started, hour_start) AS moment FROM spans) m
    JOIN spans s ON s.hour_start = m.hour_start AND s.started <= m.moment AND m.moment < s.ended
    GROUP BY 1, 2
  )
  GROUP BY 1
)
JOIN (
  SELECT hour_start,
         SUM(date_diff('microsecond', greatest(started, hour_start), least(ended, hour_start + INTERVAL 1 HOUR))) / 3.6e9 AS mean_trips
  FROM spans GROUP BY 1
) USING (hour_start)
ORDER BY hour_start
