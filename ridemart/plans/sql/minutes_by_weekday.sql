WITH t AS (
  SELECT CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s,
         CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
              THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e
  FROM trips
)
SELECT dayname(s) AS week_day_name,
       sum(date_diff('second', s, e) / 60.0) AS trip_duration_minutes_sum
FROM t
GROUP BY 1
ORDER BY 2 DESC NULLS LAST
