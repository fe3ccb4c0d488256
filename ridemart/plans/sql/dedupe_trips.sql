WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END DESC NULLS LAST, trip_id DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM trips
)
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_id FROM ranked WHERE rn = 1
