WITH current_riders AS (
  WITH base AS (
    SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member FROM (
      SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY rider_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST, birthday_date DESC NULLS LAST, account_start_date DESC NULLS LAST, account_end_date DESC NULLS LAST, is_member DESC NULLS LAST) AS rn FROM riders
    ) WHERE rn = 1
  ),
  winner AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY rider_id
        ORDER BY changed_at DESC, CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, rider_id DESC NULLS LAST, op DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST, birthday_date DESC NULLS LAST, account_start_date DESC NULLS LAST, account_end_date DESC NULLS LAST, is_member DESC NULLS LAST) AS rn
      FROM rider_updates WHERE op IN ('I', 'U', 'D')
    ) WHERE rn = 1
  )
  SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member FROM base WHERE rider_id NOT IN (SELECT rider_id FROM winner)
  UNION ALL
  SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member FROM winner WHERE op <> 'D'
)
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id,
  CASE WHEN member_id IN (SELECT rider_id FROM rider_updates) AND member_id NOT IN (SELECT rider_id FROM current_riders) THEN NULL ELSE member_id END AS member_id
FROM trips
