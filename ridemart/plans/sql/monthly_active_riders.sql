WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
r AS (SELECT CAST(date_trunc('month', s) AS DATE) AS month_start, count(DISTINCT member_id) AS n FROM parsed WHERE s IS NOT NULL AND member_id IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(DISTINCT rider_id) AS n FROM payments WHERE date IS NOT NULL AND rider_id IS NOT NULL GROUP BY 1)
SELECT coalesce(r.month_start, p.month_start) AS month_start, coalesce(r.n, 0) AS riding_riders, coalesce(p.n, 0) AS paying_riders
FROM r FULL JOIN p ON r.month_start = p.month_start
