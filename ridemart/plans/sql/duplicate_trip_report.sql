WITH versions AS (
  SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_id, count(*) AS n FROM trips GROUP BY ALL
)
SELECT trip_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM versions GROUP BY trip_id HAVING sum(n) > 1
