WITH trips_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s,
         CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e
  FROM trips
),
dim_trips AS (
  SELECT trip_id, rideable_type, s AS started_at, e AS ended_at, start_station_id, end_station_id, member_id,
         date_diff('second', s, e) / 60.0 AS trip_duration_minutes,
         CAST(isodow(s) AS INTEGER) AS week_day_number, dayname(s) AS week_day_name,
         CAST(month(s) AS INTEGER) AS trip_start_date_month
  FROM trips_parsed
)
SELECT * FROM dim_trips
