WITH base AS (
  SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member FROM (
    SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY rider_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST, birthday_date DESC NULLS LAST, account_start_date DESC NULLS LAST, account_end_date DESC NULLS LAST, is_member DESC NULLS LAST) AS rn FROM riders
  ) WHERE rn = 1
),
instants AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rider_id, changed_at
      ORDER BY CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, op DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST, birthday_date DESC NULLS LAST, account_start_date DESC NULLS LAST, account_end_date DESC NULLS LAST, is_member DESC NULLS LAST) AS rn
    FROM rider_updates WHERE op IN ('I', 'U', 'D')
  ) WHERE rn = 1
),
versions AS (
  SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS VARCHAR) AS op FROM base
  UNION ALL
  SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member, changed_at, op FROM instants
),
bounded AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY rider_id ORDER BY changed_at ASC NULLS FIRST) AS valid_to FROM versions
)
SELECT rider_id, first_name, last_name, address, birthday_date, account_start_date, account_end_date, is_member, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM bounded WHERE op IS NULL OR op <> 'D'
