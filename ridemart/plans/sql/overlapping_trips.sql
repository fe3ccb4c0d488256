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
)
SELECT a.member_id, a.trip_id AS first_trip_id, b.trip_id AS second_trip_id,
       date_diff('minute', b.s, least(a.e, b.e)) * 1.0 AS overlap_minutes
FROM rides a JOIN rides b ON a.member_id = b.member_id AND (a.s, a.trip_id) < (b.s, b.trip_id)
WHERE a.e > a.s AND b.e > b.s AND b.s < a.e
