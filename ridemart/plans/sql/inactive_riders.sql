SELECT DISTINCT rider_id FROM riders
WHERE rider_id IS NOT NULL
  AND rider_id NOT IN (SELECT member_id FROM trips WHERE member_id IS NOT NULL)
  AND rider_id NOT IN (SELECT rider_id FROM payments WHERE rider_id IS NOT NULL)
