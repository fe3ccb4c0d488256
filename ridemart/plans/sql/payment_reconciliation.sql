WITH trips_once AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
             start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) = 1
),
links AS (
  SELECT trip_id, payment_id, max(amount) AS amount FROM trip_payments GROUP BY ALL
),
known AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY date DESC NULLS LAST, amount DESC NULLS LAST, rider_id DESC NULLS LAST) = 1
),
ids AS (SELECT payment_id FROM payments UNION SELECT payment_id FROM trip_payments)
SELECT i.payment_id, any_value(k.payment_id) IS NOT NULL AS is_known, any_value(k.amount) AS amount, count(l.payment_id) AS trips,
       coalesce(sum(l.amount), 0) AS covered, any_value(k.amount) - coalesce(sum(l.amount), 0) AS difference,
       count(*) FILTER (l.payment_id IS NOT NULL AND t.trip_id IS NULL) AS unknown_trips,
       count(*) FILTER (t.member_id <> k.rider_id) AS other_rider_trips
FROM ids i
LEFT JOIN known k ON k.payment_id = i.payment_id
LEFT JOIN links l ON l.payment_id = i.payment_id
LEFT JOIN trips_once t ON t.trip_id = l.trip_id
GROUP BY i.payment_id
