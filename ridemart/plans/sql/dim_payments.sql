WITH dim_payments AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year_date, CAST(month(date) AS INTEGER) AS month_date,
         CAST(quarter(date) AS INTEGER) AS quarter_date
  FROM payments
)
SELECT * FROM dim_payments
