WITH p AS (
  SELECT t.*, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e, CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S') END AS iso
  FROM trips t
),
f AS (
  SELECT trip_id,
    coalesce(started_at IS NOT NULL AND s IS NULL, false) AS bad_start,
    coalesce(ended_at IS NOT NULL AND e IS NULL, false) AS bad_end,
    coalesce(iso IS NOT NULL, false) AS iso_start,
    coalesce(date_diff('second', s, e) < 0, false) AS negative_duration,
    coalesce(date_diff('second', s, e) = 0, false) AS zero_duration,
    coalesce(date_diff('second', s, e) > 1440 * 60, false) AS over_one_day,
    coalesce(start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL), false) AS unknown_start_station,
    coalesce(end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL), false) AS unknown_end_station,
    coalesce(member_id IS NOT NULL AND member_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL), false) AS unknown_member,
    member_id IS NULL AS missing_member
  FROM p
)
SELECT * FROM f
WHERE bad_start OR bad_end OR iso_start OR negative_duration OR zero_duration OR over_one_day
   OR unknown_start_station OR unknown_end_station OR unknown_member OR missing_member
