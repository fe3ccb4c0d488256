WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e
  FROM trips
),
trip_rows AS (
  SELECT trip_id, member_id, e, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY e DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
             start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) AS rn
  FROM parsed
),
payment_dates AS (SELECT payment_id, max(date) AS date FROM payments GROUP BY payment_id),
paid AS (
  SELECT l.trip_id, min(p.date) AS first_paid FROM trip_payments l JOIN payment_dates p USING (payment_id) GROUP BY l.trip_id
)
SELECT t.trip_id, t.member_id, t.e AS ended_at, CAST(t.e AS DATE) + 30 AS due_date, paid.first_paid AS paid_late_on
FROM trip_rows t LEFT JOIN paid USING (trip_id)
WHERE t.rn = 1 AND t.e IS NOT NULL AND (first_paid IS NULL OR first_paid > CAST(t.e AS DATE) + 30)
