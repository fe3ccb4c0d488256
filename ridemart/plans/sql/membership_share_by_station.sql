WITH m AS (
  SELECT rider_id, CASE WHEN count(DISTINCT is_member) = 1 AND count(is_member) = count(*) THEN any_value(is_member) END AS is_member
  FROM riders GROUP BY rider_id
),
c AS (
  SELECT t.start_station_id,
         count(*) FILTER (WHERE m.is_member) AS member_rides,
         count(*) FILTER (WHERE NOT m.is_member) AS casual_rides,
         count(*) FILTER (WHERE m.is_member IS NULL) AS unknown_rides
  FROM trips t LEFT JOIN m ON m.rider_id = t.member_id
  WHERE t.start_station_id IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN member_rides + casual_rides > 0 THEN member_rides / (member_rides + casual_rides) END AS member_share FROM c
