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
),
ride_side AS (
  SELECT member_id AS rider_id, CAST(date_trunc('month', started_at) AS DATE) AS month_start,
         count(*) AS rides, sum(trip_duration_minutes) AS minutes
  FROM dim_trips WHERE member_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2
),
pay_side AS (
  SELECT rider_id, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(amount) AS amount
  FROM payments WHERE rider_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
rider_month_activity AS (
  SELECT coalesce(r.rider_id, p.rider_id) AS rider_id, coalesce(r.month_start, p.month_start) AS month_start,
         CAST(coalesce(r.rides, 0) AS BIGINT) AS rides, coalesce(r.minutes, 0.0) AS minutes,
         CAST(coalesce(p.amount, 0) AS DECIMAL(22,2)) AS amount
  FROM ride_side r FULL JOIN pay_side p ON r.rider_id = p.rider_id AND r.month_start = p.month_start
)
SELECT * FROM rider_month_activity
