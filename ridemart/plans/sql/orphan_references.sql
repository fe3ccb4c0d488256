SELECT 'trips.member_id' AS source, CAST(member_id AS VARCHAR) AS missing_value, count(*) AS rows
FROM trips WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
GROUP BY member_id
UNION ALL
SELECT 'payments.rider_id', CAST(rider_id AS VARCHAR), count(*)
FROM payments WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
GROUP BY rider_id
UNION ALL
SELECT 'trips.start_station_id', start_station_id, count(*)
FROM trips WHERE start_station_id IS NOT NULL
  AND start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY start_station_id
UNION ALL
SELECT 'trips.end_station_id', end_station_id, count(*)
FROM trips WHERE end_station_id IS NOT NULL
  AND end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY end_station_id
