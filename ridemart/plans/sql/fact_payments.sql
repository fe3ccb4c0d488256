WITH station_names AS (
  SELECT station_id,
         CASE WHEN count(DISTINCT name) = 1 AND count(name) = count(*) THEN any_value(name) END AS name
  FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
rider_profile AS (
  SELECT rider_id,
         CASE WHEN count(DISTINCT is_member) = 1 AND count(is_member) = count(*) THEN any_value(is_member) END AS is_member,
         CASE WHEN count(DISTINCT birthday_date) = 1 AND count(birthday_date) = count(*) THEN any_value(birthday_date) END AS birthday_date,
         CASE WHEN count(DISTINCT account_start_date) = 1 AND count(account_start_date) = count(*) THEN any_value(account_start_date) END AS account_start_date
  FROM riders WHERE rider_id IS NOT NULL GROUP BY rider_id
),
fact_payments AS (
  SELECT y.payment_id, y.date, y.amount, y.rider_id,
         CAST(year(y.date) AS INTEGER) AS year_date, CAST(month(y.date) AS INTEGER) AS month_date,
         CAST(quarter(y.date) AS INTEGER) AS quarter_date, p.is_member,
         CASE WHEN regexp_full_match(trim(p.birthday_date), '\d{4}-\d{2}-\d{2}') THEN CAST(date_sub('year', TRY_CAST(trim(p.birthday_date) AS DATE), CAST(p.account_start_date AS DATE)) AS INTEGER) END AS age_at_account_start
  FROM payments y LEFT JOIN rider_profile p ON p.rider_id = y.rider_id
)
SELECT * FROM fact_payments
