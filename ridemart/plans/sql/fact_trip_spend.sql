WITH trips_once AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
             start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) = 1
),
rides AS (
  SELECT trip_id, start_station_id, end_station_id, member_id,
         CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s,
         CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e
  FROM trips_once
),
links AS (
  SELECT trip_id, payment_id, max(amount) AS amount FROM trip_payments GROUP BY ALL
),
paid AS (
  SELECT r.*, date_diff('second', s, e) / 60.0 AS minutes,
         (SELECT count(*) FROM links l WHERE l.trip_id = r.trip_id AND l.payment_id IN (SELECT payment_id FROM payments)) AS payments,
         coalesce((SELECT sum(amount) FROM links l WHERE l.trip_id = r.trip_id AND l.payment_id IN (SELECT payment_id FROM payments)), 0) AS amount
  FROM rides r
),
profile AS (
  SELECT rider_id, CASE WHEN count(DISTINCT is_member) = 1 AND count(is_member) = count(*) THEN any_value(is_member) END AS is_member,
         CASE WHEN count(DISTINCT birthday_date) = 1 AND count(birthday_date) = count(*) THEN any_value(birthday_date) END AS birthday_date
  FROM riders GROUP BY rider_id
)
SELECT trip_id, s AS started_at, start_station_id, end_station_id, member_id, is_member,
       CASE WHEN regexp_full_match(trim(birthday_date), '\d{4}-\d{2}-\d{2}')
            THEN CAST(date_sub('year', TRY_CAST(trim(birthday_date) AS DATE), CAST(s AS DATE)) AS INTEGER) END AS age_at_ride,
       minutes AS trip_duration_minutes, payments, amount
FROM paid LEFT JOIN profile ON rider_id = member_id
