WITH trip_rows AS (
  SELECT *, CASE WHEN regexp_full_match(started_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(started_at, '%d/%m/%Y %H:%M') END AS s
  FROM trips
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY CASE WHEN regexp_full_match(ended_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
             start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, member_id DESC NULLS LAST) = 1
),
taken AS (
  SELECT * FROM (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY date DESC NULLS LAST, amount DESC NULLS LAST, rider_id DESC NULLS LAST) = 1
  ) WHERE amount IS NOT NULL
),
tied AS (
  SELECT payment_id, trip_id, coalesce(max(amount), 0) AS amount
  FROM trip_payments WHERE trip_id IN (SELECT trip_id FROM trip_rows) AND payment_id IN (SELECT payment_id FROM taken)
  GROUP BY ALL
),
rest AS (
  SELECT p.payment_id, p.rider_id, p.date, CAST(100 * (p.amount - coalesce((SELECT sum(t.amount) FROM tied t WHERE t.payment_id = p.payment_id), 0)) AS BIGINT) AS cents
  FROM taken p
),
spread AS (
  SELECT r.payment_id, t.trip_id, r.cents, count(t.trip_id) OVER (PARTITION BY r.payment_id) AS rides,
         row_number() OVER (PARTITION BY r.payment_id ORDER BY t.s, t.trip_id) AS place
  FROM rest r LEFT JOIN trip_rows t ON t.member_id = r.rider_id AND date_trunc('month', t.s) = date_trunc('month', r.date)
),
parts AS (
  SELECT payment_id, trip_id, CASE WHEN rides = 0 THEN 'open' ELSE 'pass' END AS kind,
         CASE WHEN rides = 0 THEN cents ELSE sign(cents) * (abs(cents) // rides + CASE WHEN place <= abs(cents) % rides THEN 1 ELSE 0 END) END AS cents
  FROM spread
)
SELECT payment_id, trip_id, 'trip' AS kind, CAST(amount AS DECIMAL(23, 2)) AS amount FROM tied WHERE amount <> 0
UNION ALL
SELECT payment_id, trip_id, kind, CAST(CAST(cents AS DECIMAL(21, 0)) / 100 AS DECIMAL(23, 2)) FROM parts WHERE cents <> 0
