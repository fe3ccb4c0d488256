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
station_names AS (
  SELECT station_id,
         CASE WHEN count(DISTINCT name) = 1 AND count(name) = count(*) THEN any_value(name) END AS name
  FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
rider_profile AS (
  SELECT rider_id,
         CASE WHEN count(DISTINCT is_member) = 1 AND count(is_member) = count(*) THEN any_value(is_member) END AS is_member,
         CASE WHEN count(DISTINCT birthday_date) = 1 AND count(birthday_date) = count(*) THEN any_value(birthday_date) END AS birthday_date,
         CASE WHEN count(DISTINCT account_start_date) = 1 AND count(account_start_date) = count(*) THEN any_value(account_start_date) END AS account_start_date
  FROM riders WHERE rider_id IS NOT NULL GROUP BY rider_id
),
fact_trips AS (
  SELECT t.trip_id, t.rideable_type, t.s AS started_at, t.e AS ended_at,
         date_diff('second', t.s, t.e) / 60.0 AS trip_duration_minutes,
         CAST(isodow(t.s) AS INTEGER) AS week_day_number, CAST(hour(t.s) AS INTEGER) AS start_hour,
         t.start_station_id, t.end_station_id, a.name AS start_station_name, b.name AS end_station_name,
         t.member_id, p.is_member, CASE WHEN regexp_full_match(trim(p.birthday_date), '\d{4}-\d{2}-\d{2}') THEN CAST(date_sub('year', TRY_CAST(trim(p.birthday_date) AS DATE), CAST(t.s AS DATE)) AS INTEGER) END AS age_at_ride
  FROM trips_parsed t
  LEFT JOIN station_names a ON a.station_id = t.start_station_id
  LEFT JOIN station_names b ON b.station_id = t.end_station_id
  LEFT JOIN rider_profile p ON p.rider_id = t.member_id
)
SELECT CAST(floor(age_at_ride / 10) * 10 AS INTEGER) AS band_start, count(*) AS rides, sum(trip_duration_minutes) AS total_minutes, avg(trip_duration_minutes) AS avg_minutes FROM fact_trips GROUP BY 1
