WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY rider_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST, birthday_date DESC NULLS LAST, account_start_date DESC NULLS LAST, account_end_date DESC NULLS LAST, is_member DESC NULLS LAST) AS rn FROM riders) WHERE rn = 1),
c AS (SELECT rider_id, CAST(date_trunc('month', account_start_date) AS DATE) AS cohort_month FROM base WHERE account_start_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT member_id, CAST(date_trunc('month', s) AS DATE) AS m FROM parsed WHERE member_id IS NOT NULL AND s IS NOT NULL),
o AS (
  SELECT c.cohort_month, CAST((year(act.m) - year(c.cohort_month)) * 12 + month(act.m) - month(c.cohort_month) AS INTEGER) AS month_offset
  FROM c JOIN act ON act.member_id = c.rider_id
)
SELECT o.cohort_month, o.month_offset, count(*) AS active_riders, any_value(sizes.cohort_size) AS cohort_size
FROM o JOIN sizes ON sizes.cohort_month = o.cohort_month WHERE o.month_offset >= 0 GROUP BY 1, 2
