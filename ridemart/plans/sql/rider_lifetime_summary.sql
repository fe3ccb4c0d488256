WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
ids AS (SELECT DISTINCT rider_id FROM riders WHERE rider_id IS NOT NULL),
t AS (SELECT member_id, count(*) AS trips, min(s) AS first_trip_at, max(s) AS last_trip_at, sum(minutes) AS minutes FROM parsed WHERE member_id IS NOT NULL GROUP BY 1),
p AS (SELECT rider_id, count(*) AS payments, sum(amount) AS amount FROM payments WHERE rider_id IS NOT NULL GROUP BY 1)
SELECT ids.rider_id, coalesce(t.trips, 0) AS trips, t.first_trip_at, t.last_trip_at, coalesce(t.minutes, 0.0) AS minutes,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.amount, 0) AS DECIMAL(22,2)) AS amount
FROM ids LEFT JOIN t ON t.member_id = ids.rider_id LEFT JOIN p ON p.rider_id = ids.rider_id
