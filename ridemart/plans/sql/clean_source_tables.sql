WITH trimmed AS (
  SELECT *, nullif(regexp_replace(started_at, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g'), '') AS s,
    nullif(regexp_replace(ended_at, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g'), '') AS e
  FROM trips
),
read AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) [0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?')
      THEN try_strptime(s, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS starts,
    CASE WHEN regexp_full_match(e, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) [0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?')
      THEN try_strptime(e, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS ends,
    nullif(regexp_replace(start_station_id, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g'), '') AS a,
    nullif(regexp_replace(end_station_id, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g'), '') AS b
  FROM trimmed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ends DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM read
)
SELECT trip_id, nullif(lower(regexp_replace(rideable_type, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')), '') AS rideable_type, starts AS started_at, ends AS ended_at,
  CASE WHEN a IN (SELECT station_id FROM stations) THEN a ELSE coalesce((SELECT min(station_id) FROM stations WHERE lower(station_id) = lower(a)), a) END AS start_station_id,
  CASE WHEN b IN (SELECT station_id FROM stations) THEN b ELSE coalesce((SELECT min(station_id) FROM stations WHERE lower(station_id) = lower(b)), b) END AS end_station_id,
  member_id
FROM ranked WHERE rn = 1
