WITH dim_riders AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(birthday_date), '\d{4}-\d{2}-\d{2}')
              THEN CAST(date_sub('year', TRY_CAST(trim(birthday_date) AS DATE), current_date) AS INTEGER) END AS age,
         CAST(year(account_start_date) AS INTEGER) AS year_account_start_date
  FROM riders
)
SELECT * FROM dim_riders
