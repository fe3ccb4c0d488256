WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e,
         date_diff('second', CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END) / 60.0 AS minutes
  FROM trips
)
SELECT lower(trim(rideable_type)) AS rideable_type, CAST(isodow(s) AS INTEGER) AS week_day_number,
       CAST(hour(s) AS INTEGER) AS start_hour, count(*) AS rides
FROM parsed WHERE s IS NOT NULL GROUP BY 1, 2, 3
