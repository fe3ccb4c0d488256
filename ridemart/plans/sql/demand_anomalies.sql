WITH versions AS (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM trips
),
starts AS (
  SELECT start_station_id, CAST(CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS DATE) AS date
  FROM versions WHERE rn = 1 AND start_station_id IS NOT NULL
),
counts AS (SELECT start_station_id, date, count(*) AS n FROM starts WHERE date IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT s.start_station_id, d.date, coalesce(c.n, 0) AS departures
  FROM (SELECT DISTINCT start_station_id FROM counts) s CROSS JOIN (SELECT DISTINCT date FROM counts) d
  LEFT JOIN counts c ON c.start_station_id = s.start_station_id AND c.date = d.date
),
judged AS (
  SELECT g.start_station_id, g.date, g.departures, median(o.departures) AS expected
  FROM grid g JOIN grid o ON o.start_station_id = g.start_station_id AND o.date != g.date
    AND abs(date_diff('day', g.date, o.date)) % 7 = 0 AND abs(date_diff('day', g.date, o.date)) <= 56
  GROUP BY ALL HAVING count(*) >= 4
),
usual AS (SELECT start_station_id, greatest(median(abs(departures - expected)), 1) AS spread FROM judged GROUP BY ALL)
SELECT start_station_id, date, departures, expected, (departures - expected) / spread AS score
FROM judged JOIN usual USING (start_station_id)
WHERE abs((departures - expected) / spread) > 5
