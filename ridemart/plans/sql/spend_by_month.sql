SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS sum_of_amount, CAST(month(date) AS INTEGER) AS payment_month
FROM payments
GROUP BY 2
ORDER BY 2 DESC NULLS LAST
