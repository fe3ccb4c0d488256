WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
),
pay AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, sum(amount) AS amount FROM payments WHERE date IS NOT NULL GROUP BY 1),
ride AS (SELECT CAST(date_trunc('month', s) AS DATE) AS month_start, sum(minutes) AS minutes FROM parsed WHERE s IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(p.month_start, r.month_start) AS month_start,
         CAST(coalesce(p.amount, 0) AS DECIMAL(22,2)) AS amount, coalesce(r.minutes, 0.0) AS minutes
  FROM pay p FULL JOIN ride r ON p.month_start = r.month_start
)
SELECT month_start, amount, minutes, CASE WHEN minutes <> 0 THEN CAST(amount AS DOUBLE) / minutes END AS amount_per_minute FROM j
