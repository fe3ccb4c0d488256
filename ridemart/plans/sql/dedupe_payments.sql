WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY payment_id ORDER BY date DESC NULLS LAST, amount DESC NULLS LAST, rider_id DESC NULLS LAST) AS rn
  FROM payments
)
SELECT payment_id, date, amount, rider_id FROM ranked WHERE rn = 1
