WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
d AS (SELECT start_station_id AS station_id, CAST(s AS DATE) AS date, count(*) AS n FROM parsed WHERE start_station_id IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2),
a AS (SELECT end_station_id AS station_id, CAST(e AS DATE) AS date, count(*) AS n FROM parsed WHERE end_station_id IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.date, a.date) AS date,
       coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals, coalesce(a.n, 0) - coalesce(d.n, 0) AS net_flow
FROM d FULL JOIN a ON d.station_id = a.station_id AND d.date = a.date
