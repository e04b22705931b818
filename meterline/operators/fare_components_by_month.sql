-- Per pickup month: trips, sums of the fare components and total, and trips whose parts miss their total.
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS trips,
       SUM(fare_amount) AS sum_fare_amount,
       SUM(extra) AS sum_extra,
       SUM(mta_tax) AS sum_mta_tax,
       SUM(tip_amount) AS sum_tip_amount,
       SUM(tolls_amount) AS sum_tolls_amount,
       SUM(improvement_surcharge) AS sum_improvement_surcharge,
       SUM(congestion_surcharge) AS sum_congestion_surcharge,
       SUM(total_amount) AS sum_total_amount,
       COUNT(*) FILTER (WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL
                          AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
                          AND improvement_surcharge IS NOT NULL AND congestion_surcharge IS NOT NULL
                          AND fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                              + congestion_surcharge <> total_amount) AS unbalanced_trips
FROM kept_trips
GROUP BY 1
ORDER BY 1
