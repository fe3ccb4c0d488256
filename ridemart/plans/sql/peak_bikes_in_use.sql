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
real AS (SELECT * FROM rides WHERE e > s),
days AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day FROM real
),
-- the number in use can only rise when a ride starts, or be carried over midnight
moments AS (SELECT day, day AS moment FROM days UNION SELECT date_trunc('day', s), s FROM real),
counted AS (SELECT day, moment, count(*) AS bikes FROM moments JOIN real ON s <= moment AND moment < e GROUP BY day, moment)
SELECT CAST(day AS DATE) AS date, max(bikes) AS peak_bikes, arg_min(moment, (-bikes, moment)) AS peak_at FROM counted GROUP BY day
