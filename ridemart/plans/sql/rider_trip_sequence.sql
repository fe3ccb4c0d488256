WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
n AS (
  SELECT member_id, trip_id, s,
         row_number() OVER (PARTITION BY member_id ORDER BY s, trip_id NULLS FIRST, e NULLS FIRST) AS trip_number
  FROM parsed WHERE member_id IS NOT NULL AND s IS NOT NULL
)
SELECT member_id, CAST(trip_number AS INTEGER) AS trip_number, trip_id, s AS started_at,
       date_diff('second', lag(s) OVER (PARTITION BY member_id ORDER BY trip_number), s) / 60.0 AS minutes_since_previous
FROM n
