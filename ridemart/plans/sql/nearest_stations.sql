WITH coords AS (
  SELECT station_id, CAST(any_value(latitude) AS DOUBLE) AS lat, CAST(any_value(longitude) AS DOUBLE) AS lon
  FROM stations GROUP BY station_id
  HAVING count(DISTINCT longitude) = 1 AND count(longitude) = count(*)
     AND count(DISTINCT latitude) = 1 AND count(latitude) = count(*)
),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbor_id, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM coords a JOIN coords b ON a.station_id <> b.station_id
),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbor_id) AS rank FROM pairs)
SELECT station_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM k WHERE rank <= 3
