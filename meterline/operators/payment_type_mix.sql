-- Per payment type code (null its own row): description, trips, fares and tipping.
SELECT t.payment_type_id, c.description, COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.tip_amount) AS DOUBLE) / NULLIF(COUNT(t.tip_amount), 0) AS average_tip_amount,
       CAST(SUM(t.tip_pct) AS DOUBLE) / NULLIF(COUNT(t.tip_pct), 0) AS average_tip_percent
FROM kept_trips t
LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'))
  AS c(payment_type_id, description) ON c.payment_type_id = t.payment_type_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST
