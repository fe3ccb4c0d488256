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
dim_riders AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(birthday_date), '\d{4}-\d{2}-\d{2}')
              THEN CAST(date_sub('year', TRY_CAST(trim(birthday_date) AS DATE), current_date) AS INTEGER) END AS age,
         CAST(year(account_start_date) AS INTEGER) AS year_account_start_date
  FROM riders
),
dim_payments AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year_date, CAST(month(date) AS INTEGER) AS month_date,
         CAST(quarter(date) AS INTEGER) AS quarter_date
  FROM payments
),
fact_table AS (
  SELECT t.trip_id, t.start_station_id, t.end_station_id, t.member_id, r.rider_id, t.trip_duration_minutes,
         r.age, p.payment_id, p.amount
  FROM dim_trips t
  LEFT JOIN stations s ON s.station_id = t.start_station_id
  LEFT JOIN dim_payments p ON t.member_id = p.rider_id
  LEFT JOIN dim_riders r ON r.rider_id = p.rider_id
  WHERE t.trip_id IS NOT NULL AND t.member_id IS NOT NULL
    AND t.end_station_id IS NOT NULL AND t.start_station_id IS NOT NULL
)
SELECT end_station_id, sum(trip_duration_minutes) AS sum_trip_duration_minutes FROM fact_table GROUP BY 1 HAVING end_station_id IS NOT NULL ORDER BY 2 DESC NULLS LAST
