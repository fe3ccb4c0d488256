WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
), coords AS (
  SELECT station_id, CAST(any_value(latitude) AS DOUBLE) AS lat, CAST(any_value(longitude) AS DOUBLE) AS lon
  FROM stations GROUP BY station_id
  HAVING count(DISTINCT longitude) = 1 AND count(longitude) = count(*)
     AND count(DISTINCT latitude) = 1 AND count(latitude) = count(*)
)
SELECT t.trip_id, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km, t.minutes AS trip_duration_minutes,
       CASE WHEN t.minutes > 0 THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) / (t.minutes / 60.0) END AS speed_kmh
FROM parsed t JOIN coords a ON a.station_id = t.start_station_id JOIN coords b ON b.station_id = t.end_station_id
