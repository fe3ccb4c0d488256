SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS sum_of_amount, CAST(year(date) AS INTEGER) AS payment_year
FROM payments
GROUP BY 2
ORDER BY 2 NULLS FIRST
