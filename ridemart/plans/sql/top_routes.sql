WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
r AS (
  SELECT CAST(date_trunc('month', s) AS DATE) AS month_start, start_station_id, end_station_id, count(*) AS rides
  FROM parsed WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2, 3
),
k AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY rides DESC, start_station_id, end_station_id) AS rank FROM r)
SELECT month_start, CAST(rank AS INTEGER) AS rank, start_station_id, end_station_id, rides FROM k WHERE rank <= 10
